"""The four request logs applied one request at a time, in plain Python."""

import re
from datetime import date

from model import INT32, PERSON_LIMITS, fold, parse_int, requests, rows, strip

KEYS = {"categories": "category_id", "courses": "course_id", "participants": "participant_id", "enrollments": "enrollment_id"}
LOGS = {"categories": "category_requests", "courses": "course_requests", "participants": "participant_requests",
        "enrollments": "enrollment_requests"}
UNIQUE = ("name", "email", "phone", "username")


def parse_date(text):
    try:
        return date.fromisoformat(strip(text)) if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", strip(text)) else None
    except ValueError:
        return None


class Tables:
    """The tables as dicts by id, with counts of what rows hold so that every request is quick to decide."""

    def __init__(self, tables_dir):
        self.rows = {t: {} for t in KEYS}
        self.held = {}
        for table, key in KEYS.items():
            for row in rows(tables_dir, table):
                self.put(table, row[key], row)
        self.last = {t: max(self.rows[t], default=0) for t in KEYS}

    def holds(self, table, row):
        if table == "enrollments":
            yield from (("course", row["course_id"]), ("participant", row["participant_id"]), ("pair", row["participant_id"], row["course_id"]))
        elif table != "participants":
            yield table, fold(row["name"])
        if table == "courses":
            yield "category", row["category_id"]
        if table == "participants":
            yield from ((f, fold(row[f])) for f in UNIQUE if row[f] is not None)

    def put(self, table, row_id, row):
        old = self.rows[table].pop(row_id, None)
        for now, by in ((old, -1), (row, 1)):
            for key in self.holds(table, now) if now else ():
                self.held[key] = self.held.get(key, 0) + by
        if row:
            self.rows[table][row_id] = row

    def add(self, table, row):
        self.last[table] += 1
        self.put(table, self.last[table], {KEYS[table]: self.last[table]} | row)


def decide(t, table, r):
    """Codes of a refused request, or the new values of its row."""
    def held(*key):
        return t.held.get(key, 0) > 0

    row_id, kind = r[KEYS[table]] if r["kind"] != "register" and r["kind"] != "enroll" else None, r["kind"]
    if kind == "delete":
        if row_id not in t.rows[table]:
            return ["not_found"]
        return ["has_dependents"] if table != "enrollments" and held(KEYS[table][:-3], row_id) else None
    errors = ["not_found"] if kind == "update" and row_id not in t.rows[table] else []
    if table == "categories":
        new = {f: strip(r[f]) if kind == "register" else r[f] or "" for f in ("name", "description")}
        if kind == "register":
            errors += ["name_required"] * (new["name"] == "") + ["name_taken"] * held(table, fold(new["name"]))
        return errors or ["name_too_long"] * (len(new["name"]) > 50) or new
    if table == "courses":
        new = {f: strip(r[f]) if kind == "register" else r[f] or "" for f in ("name", "description")}
        duration, category = strip(r["duration_hours"]), strip(r["category_id"])
        new |= {"duration_hours": parse_int(duration, INT32), "category_id": parse_int(category)}
        unknown = new["category_id"] not in t.rows["categories"]
        late = ["name_too_long"] * (len(new["name"]) > 100)
        if kind == "register":
            errors += [f"{f}_required" for f in ("name", "description") if new[f] == ""]
            errors += ["category_required"] * (category == "") + ["category_unknown"] * unknown
            errors += ["name_taken"] * held(table, fold(new["name"]))
            return errors or late + ["duration_hours_invalid"] * (duration != "" and new["duration_hours"] is None) or new
        number = re.fullmatch("[+-]?[0-9]+", category)
        errors += ["duration_hours_invalid"] * (new["duration_hours"] is None) + ["category_id_invalid"] * (not number)
        return errors + ["category_unknown"] * bool(number and unknown) + late or new
    if table == "participants":
        new = {f: strip(r[f]) for f, _ in PERSON_LIMITS}
        late = [f"{f}_too_long" for f, n in PERSON_LIMITS if len(new[f]) > n]
        new |= {"age": parse_int(r["age"], INT32), "username": new["username"] or None}
        late += ["age_invalid"] * (strip(r["age"]) != "" and new["age"] is None)
        missing = [f"{f}_required" for f in ("name", "email", "phone") if new[f] == ""]
        if kind == "register":
            errors += missing + [f"{f}_taken" for f in UNIQUE if new[f] is not None and held(f, fold(new[f]))]
            return errors or late or new | {"registered_on": r["received_at"].date()}
        errors += ["required_fields"] * bool(missing)
        if not errors and new["username"] not in (None, t.rows[table][row_id]["username"]):
            key, own = fold(new["username"]), t.rows[table][row_id]["username"]
            others = t.held.get(("username", key), 0) - (own is not None and fold(own) == key)
            errors += ["username_taken"] * (others > 0)
        return (errors or late)[:1] or new
    new = {f: parse_int(r[f]) for f in ("participant_id", "course_id")}
    unknown = [f"{f[:-3]}_unknown" for f in new if new[f] not in t.rows[f"{f[:-3]}s"]]
    if kind == "enroll":
        if None not in new.values() and held("pair", new["participant_id"], new["course_id"]):
            return ["already_enrolled"]
        return unknown or new | {"enrolled_on": r["received_at"].date()}
    new["enrolled_on"] = parse_date(r["enrolled_on"])
    return errors + unknown + ["enrolled_on_invalid"] * (new["enrolled_on"] is None) or new


def apply_in_order(tables_dir):
    """Returns the tables and, per (table, seq), the codes of refused requests (none if accepted) and the row's id."""
    t, decided = Tables(tables_dir), {}
    log = [(r["seq"], place, table, r) for place, (table, name) in enumerate(LOGS.items()) for r in requests(tables_dir, name)]
    for seq, _, table, r in sorted(log, key=lambda x: x[:2]):
        result = decide(t, table, r)
        if isinstance(result, list):
            decided[table, seq] = (result, None if r["kind"] in ("register", "enroll") else r[KEYS[table]])
        elif r["kind"] in ("register", "enroll"):
            t.add(table, result)
            decided[table, seq] = ([], t.last[table])
        else:
            row_id = r[KEYS[table]]
            t.put(table, row_id, result and t.rows[table][row_id] | result)
            decided[table, seq] = ([], row_id)
    return t, decided
