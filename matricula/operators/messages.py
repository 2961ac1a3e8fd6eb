"""The message each rejected registration gets, with what its form held."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matricula.operators import changes as chg
from matricula.operators.requests import requests_of

# What the registration forms say for each error code.
MESSAGES = {
    "category_requests": {
        "name_required": "El nombre de la categoría es obligatorio.",
        "name_taken": "El nombre de la categoría ya está registrado.",
    },
    "course_requests": {
        "name_required": "El nombre del curso es obligatorio.",
        "description_required": "La descripción es obligatoria.",
        "category_required": "Debe seleccionar una categoría.",
        "category_unknown": "La categoría seleccionada no es válida.",
        "name_taken": "Ya existe un curso con ese nombre.",
    },
    "participant_requests": {
        "name_required": "El nombre completo es obligatorio.",
        "email_required": "El correo electrónico es obligatorio.",
        "phone_required": "El teléfono es obligatorio.",
        "name_taken": "Ya existe un participante con ese nombre completo.",
        "email_taken": "Ya existe un participante con ese correo electrónico.",
        "phone_taken": "Ya existe un participante con ese teléfono.",
        "username_taken": "Ese nombre de usuario ya está en uso.",
    },
}


def _messages(name: str, log: DataFrame, decided: DataFrame) -> DataFrame:
    texts = F.create_map(*[F.lit(x) for pair in MESSAGES[name].items() for x in pair])
    said = F.array_join(F.transform("errors", lambda code: F.coalesce(texts[code], code)), " ")
    typed = [c for c in log.columns if c not in ("seq", "received_at", "kind", "participant_id", "course_id", "password")]
    if name == "category_requests":
        typed.remove("category_id")
    form = F.create_map(*[x for c in typed for x in (F.lit(c), F.col(c))])
    rejected = decided.where(F.col("status") == chg.REJECTED).select("seq", "errors")
    return requests_of(log, "register").select("seq", form.alias("form")).join(rejected, "seq").select(
        F.lit(name).alias("log"), "seq", "form", "errors", said.alias("message"))


def rejection_messages(logs: dict[str, DataFrame], tables: dict[str, DataFrame]) -> DataFrame:
    """One row per rejected registration: ``log``, ``seq``, ``form``, ``errors`` and ``message``.

    ``form`` maps each field to what was typed, without the password.  ``message`` joins the
    texts of all error codes, in order; a code without a text stands for itself.
    """
    decided = {
        "category_requests": chg.decide_categories(logs["category_requests"], tables["categories"]),
        "course_requests": chg.decide_courses(logs["course_requests"], tables["courses"], tables["categories"]),
        "participant_requests": chg.decide_registrations(logs["participant_requests"], tables["participants"]),
    }
    return reduce(DataFrame.unionByName, [_messages(name, logs[name], rows) for name, rows in decided.items()])
