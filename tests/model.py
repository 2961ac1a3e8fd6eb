"""Plain-Python models that process requests one at a time, in seq order.

They restate the rules independently of the Spark code so the set-oriented
jobs can be checked against one-at-a-time processing.
"""

import unicodedata

import duckdb

INT32 = (-(2**31), 2**31 - 1)
INT64 = (-(2**63), 2**63 - 1)


def fold(text):
    decomposed = unicodedata.normalize("NFD", text)
    return "".join(c for c in decomposed if not unicodedata.category(c).startswith("M")).lower()


def strip(text):
    return (text or "").strip()


def parse_int(text, bounds=INT64):
    s = strip(text)
    body = s[1:] if s[:1] in "+-" else s
    if not body or not all("0" <= c <= "9" for c in body):
        return None
    value = int(s)
    return value if bounds[0] <= value <= bounds[1] else None


def rows(tables_dir, name):
    con = duckdb.connect()
    cur = con.execute(f"SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def requests(tables_dir, name, *kinds):
    seen = {}
    for r in rows(tables_dir, name):
        if kinds and r.get("kind") not in kinds:
            continue
        seen.setdefault(r["seq"], r)
    return [seen[s] for s in sorted(seen)]


def register_categories(tables_dir):
    stored = {fold(r["name"]) for r in rows(tables_dir, "categories") if r["name"] is not None}
    next_id = max(r["category_id"] for r in rows(tables_dir, "categories")) + 1
    out = {}
    for r in requests(tables_dir, "category_requests", "register"):
        name = strip(r["name"])
        errs = []
        if name == "":
            errs.append("name_required")
        if fold(name) in stored:
            errs.append("name_taken")
        if not errs and len(name) > 50:
            errs.append("name_too_long")
        if errs:
            out[r["seq"]] = ("rejected", None, errs)
        else:
            stored.add(fold(name))
            out[r["seq"]] = ("accepted", next_id, [])
            next_id += 1
    return out


def register_courses(tables_dir):
    stored = {fold(r["name"]) for r in rows(tables_dir, "courses") if r["name"] is not None}
    cats = {r["category_id"] for r in rows(tables_dir, "categories")}
    next_id = max(r["course_id"] for r in rows(tables_dir, "courses")) + 1
    out = {}
    for r in requests(tables_dir, "course_requests", "register"):
        name, desc, dur, cat = (strip(r[f]) for f in ("name", "description", "duration_hours", "category_id"))
        errs = []
        if name == "":
            errs.append("name_required")
        if desc == "":
            errs.append("description_required")
        if cat == "":
            errs.append("category_required")
        if parse_int(cat) not in cats:
            errs.append("category_unknown")
        if fold(name) in stored:
            errs.append("name_taken")
        if not errs:
            if len(name) > 100:
                errs.append("name_too_long")
            if dur != "" and parse_int(dur, INT32) is None:
                errs.append("duration_hours_invalid")
        if errs:
            out[r["seq"]] = ("rejected", None, errs)
        else:
            stored.add(fold(name))
            out[r["seq"]] = ("accepted", next_id, [])
            next_id += 1
    return out


PERSON_LIMITS = [("name", 100), ("email", 100), ("phone", 15), ("address", 255), ("gender", 10),
                 ("occupation", 100), ("username", 50)]


def register_participants(tables_dir):
    people = rows(tables_dir, "participants")
    held = {f: {fold(p[f]) for p in people if p[f] is not None} for f in ("name", "email", "phone", "username")}
    next_id = max(p["participant_id"] for p in people) + 1
    out = {}
    for r in requests(tables_dir, "participant_requests", "register"):
        v = {f: strip(r[f]) for f in ("name", "email", "phone", "address", "age", "gender", "occupation",
                                      "username")}
        errs = [f"{f}_required" for f in ("name", "email", "phone") if v[f] == ""]
        for f in ("name", "email", "phone", "username"):
            if f == "username" and v[f] == "":
                continue
            if fold(v[f]) in held[f]:
                errs.append(f"{f}_taken")
        if not errs:
            errs = [f"{f}_too_long" for f, n in PERSON_LIMITS if len(v[f]) > n]
            if v["age"] != "" and parse_int(v["age"], INT32) is None:
                errs.append("age_invalid")
        if errs:
            out[r["seq"]] = ("rejected", None, errs)
        else:
            for f in ("name", "email", "phone", "username"):
                if v[f] != "":
                    held[f].add(fold(v[f]))
            out[r["seq"]] = ("accepted", next_id, [])
            next_id += 1
    return out


def enroll_participants(tables_dir):
    enrolled = rows(tables_dir, "enrollments")
    pairs = {(e["participant_id"], e["course_id"]) for e in enrolled
             if e["participant_id"] is not None and e["course_id"] is not None}
    people = {p["participant_id"] for p in rows(tables_dir, "participants")}
    courses = {c["course_id"] for c in rows(tables_dir, "courses")}
    next_id = max(e["enrollment_id"] for e in enrolled) + 1
    out = {}
    for r in requests(tables_dir, "enrollment_requests", "enroll"):
        pid, cid = parse_int(r["participant_id"]), parse_int(r["course_id"])
        if pid is not None and cid is not None and (pid, cid) in pairs:
            errs = ["already_enrolled"]
        else:
            errs = []
            if pid not in people:
                errs.append("participant_unknown")
            if cid not in courses:
                errs.append("course_unknown")
        if errs:
            out[r["seq"]] = ("rejected", None, errs)
        else:
            pairs.add((pid, cid))
            out[r["seq"]] = ("accepted", next_id, [])
            next_id += 1
    return out


def update_participants(tables_dir):
    people = {p["participant_id"]: p for p in rows(tables_dir, "participants")}
    holders = {}
    for p in people.values():
        if p["username"] is not None:
            holders.setdefault(fold(p["username"]), set()).add(p["participant_id"])
    claims = {}
    out = {}
    for r in requests(tables_dir, "participant_requests", "update"):
        pid = r["participant_id"]
        v = {f: strip(r[f]) for f in ("name", "email", "phone", "address", "age", "gender", "occupation",
                                      "username")}
        err = None
        if pid not in people:
            err = "not_found"
        elif "" in (v["name"], v["email"], v["phone"]):
            err = "required_fields"
        else:
            current = people[pid]["username"] or ""
            if v["username"] != "" and v["username"] != current:
                key = fold(v["username"])
                others = holders.get(key, set()) - {pid}
                claimed = claims.get(key)
                if others or (claimed is not None and claimed != pid):
                    err = "username_taken"
            if err is None:
                for f, n in PERSON_LIMITS:
                    if len(v[f]) > n:
                        err = f"{f}_too_long"
                        break
            if err is None and v["age"] != "" and parse_int(v["age"], INT32) is None:
                err = "age_invalid"
        if err is None:
            if v["username"] != "":
                claims.setdefault(fold(v["username"]), pid)
            out[r["seq"]] = (pid, "accepted", [])
        else:
            out[r["seq"]] = (pid, "rejected", [err])
    return out


def like(text, term):
    """Case- and accent-blind '%term%' match with % _ and backslash escapes."""
    import re

    if text is None:
        return False
    pattern, i, t = [], 0, fold(term)
    while i < len(t):
        c = t[i]
        if c == "\\" and i + 1 < len(t):
            pattern.append(re.escape(t[i + 1]))
            i += 2
            continue
        pattern.append(".*" if c == "%" else "." if c == "_" else re.escape(c))
        i += 1
    return re.search("".join(pattern), fold(text), re.S) is not None


def search_participants(tables_dir, term):
    out = set()
    for p in rows(tables_dir, "participants"):
        date = p["registered_on"].isoformat() if p["registered_on"] else None
        if term == "" or any(like(v, term) for v in (p["name"], p["email"], p["phone"], date)):
            out.add(p["participant_id"])
    return out


def check_password(stored, password):
    import hashlib
    import hmac

    if stored is None:
        return False
    try:
        method, salt, expected = stored.split("$", 2)
        parts = method.split(":")
        if parts[0] == "pbkdf2":
            got = hashlib.pbkdf2_hmac(parts[1], password.encode(), salt.encode(), int(parts[2])).hex()
        elif parts[0] == "scrypt":
            n, r, p = (int(x) for x in parts[1:4])
            got = hashlib.scrypt(password.encode(), salt=salt.encode(), n=n, r=r, p=p,
                                 maxmem=256 * n * r * p + 2**26, dklen=64).hex()
        else:
            return False
    except (ValueError, IndexError):
        return False
    return hmac.compare_digest(got, expected)


def verify_logins(tables_dir):
    people = {}
    for p in rows(tables_dir, "participants"):
        if p["username"] is not None:
            people[fold(p["username"])] = p
    out = {}
    for a in requests(tables_dir, "login_attempts"):
        p = people.get(fold(strip(a["username"])))
        if p is None:
            out[a["seq"]] = ("unknown_user", None)
        elif check_password(p["password_hash"], strip(a["password"])):
            out[a["seq"]] = ("ok", p["participant_id"])
        else:
            out[a["seq"]] = ("wrong_password", None)
    return out


def update_courses(tables_dir):
    courses = {c["course_id"] for c in rows(tables_dir, "courses")}
    cats = {c["category_id"] for c in rows(tables_dir, "categories")}
    out = {}
    for r in requests(tables_dir, "course_requests", "update"):
        dur, cat = parse_int(r["duration_hours"], INT32), parse_int(r["category_id"])
        errs = []
        if r["course_id"] not in courses:
            errs.append("not_found")
        if dur is None:
            errs.append("duration_hours_invalid")
        if cat is None:
            errs.append("category_id_invalid")
        elif cat not in cats:
            errs.append("category_unknown")
        if len(r["name"] or "") > 100:
            errs.append("name_too_long")
        out[r["seq"]] = (r["course_id"], "rejected" if errs else "accepted", errs)
    return out


def update_enrollments(tables_dir):
    import datetime as dt

    ids = {e["enrollment_id"] for e in rows(tables_dir, "enrollments")}
    people = {p["participant_id"] for p in rows(tables_dir, "participants")}
    courses = {c["course_id"] for c in rows(tables_dir, "courses")}

    def date_ok(text):
        s = strip(text)
        if len(s) != 10 or s[4] != "-" or s[7] != "-" or not (s[:4] + s[5:7] + s[8:]).isascii() \
                or not (s[:4] + s[5:7] + s[8:]).isdigit():
            return False
        try:
            dt.date(int(s[:4]), int(s[5:7]), int(s[8:]))
            return True
        except ValueError:
            return False

    out = {}
    for r in requests(tables_dir, "enrollment_requests", "update"):
        errs = []
        if r["enrollment_id"] not in ids:
            errs.append("not_found")
        if parse_int(r["participant_id"]) not in people:
            errs.append("participant_unknown")
        if parse_int(r["course_id"]) not in courses:
            errs.append("course_unknown")
        if not date_ok(r["enrolled_on"]):
            errs.append("enrolled_on_invalid")
        out[r["seq"]] = (r["enrollment_id"], "rejected" if errs else "accepted", errs)
    return out


def required_fields(tables_dir):
    out = {}
    spec = [("category_requests", ("register",), ["name"]),
            ("course_requests", ("register",), ["name", "description", "category_id"]),
            ("participant_requests", ("register", "update"), ["name", "email", "phone"])]
    for log, kinds, fields in spec:
        for r in requests(tables_dir, log, *kinds):
            missing = [f for f in fields if strip(r[f]) == ""]
            if missing:
                out[(log, r["seq"])] = missing
    return out


def quarantine(tables_dir):
    import datetime as dt

    def bad_date(text):
        s = strip(text)
        if s == "":
            return False
        if len(s) != 10 or s[4] != "-" or s[7] != "-" or not (s[:4] + s[5:7] + s[8:]).isascii() \
                or not (s[:4] + s[5:7] + s[8:]).isdigit():
            return True
        try:
            dt.date(int(s[:4]), int(s[5:7]), int(s[8:]))
            return False
        except ValueError:
            return True

    spec = {"course_requests": [("duration_hours", INT32), ("category_id", INT64)],
            "participant_requests": [("age", INT32)],
            "enrollment_requests": [("participant_id", INT64), ("course_id", INT64), ("enrolled_on", None)]}
    out = set()
    for log, fields in spec.items():
        for r in requests(tables_dir, log):
            if r["kind"] == "delete":
                continue
            for f, bounds in fields:
                if bounds is None:
                    if bad_date(r[f]):
                        out.add((log, r["seq"], f, r[f]))
                elif strip(r[f]) != "" and parse_int(r[f], bounds) is None:
                    out.add((log, r["seq"], f, r[f]))
    return out


def dedupe_stats(tables_dir):
    out = {}
    for log in ("category_requests", "course_requests", "participant_requests", "enrollment_requests",
                "login_attempts"):
        all_rows = rows(tables_dir, log)
        tcol = "attempted_at" if log == "login_attempts" else "received_at"
        unique = requests(tables_dir, log)
        late, best = 0, None
        for r in unique:
            if best is not None and r[tcol] < best:
                late += 1
            best = r[tcol] if best is None or r[tcol] > best else best
        out[log] = (len(all_rows), len(unique), len(all_rows) - len(unique), late)
    return out


def duplicate_groups(tables_dir):
    out = set()
    people = rows(tables_dir, "participants")
    for field in ("name", "email", "phone"):
        groups = {}
        for p in people:
            if p[field] is not None:
                groups.setdefault(fold(strip(p[field])), []).append(p["participant_id"])
        for ids in groups.values():
            if len(ids) >= 2:
                for i in ids:
                    out.add((field, i, min(ids), len(ids)))
    return out


EMAIL_LOCAL = set("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789.!#$%&'*+/=?^_`{|}~-")
LABEL = set("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789-")


def email_ok(text):
    if text.count("@") != 1:
        return False
    local, domain = text.split("@")
    if not local or any(c not in EMAIL_LOCAL for c in local):
        return False
    for label in domain.split("."):
        if not (1 <= len(label) <= 63) or any(c not in LABEL for c in label) or label[0] == "-" or label[-1] == "-":
            return False
    return True


def form_rules(tables_dir):
    out = set()
    for r in requests(tables_dir, "participant_requests", "register", "update"):
        if not email_ok(strip(r["email"])):
            out.add(("participant_requests", r["seq"], "email_shape"))
        if r["kind"] == "register":
            age = parse_int(r["age"])
            if age is not None and age < 0:
                out.add(("participant_requests", r["seq"], "age_negative"))
            if strip(r["gender"]) not in ("Masculino", "Femenino", "Otro"):
                out.add(("participant_requests", r["seq"], "gender_not_listed"))
    for r in requests(tables_dir, "category_requests", "register"):
        if strip(r["description"]) == "":
            out.add(("category_requests", r["seq"], "description_required"))
    for r in requests(tables_dir, "course_requests", "update"):
        if strip(r["duration_hours"]) == "":
            out.add(("course_requests", r["seq"], "duration_required"))
    return out


def existing_conflicts(tables_dir):
    out = set()
    spec = [("category_requests", "categories", ["name"]), ("course_requests", "courses", ["name"]),
            ("participant_requests", "participants", ["name", "email", "phone", "username"])]
    for log, table, fields in spec:
        stored = rows(tables_dir, table)
        for field in fields:
            counts = {}
            for s in stored:
                if s[field] is not None:
                    counts[fold(s[field])] = counts.get(fold(s[field]), 0) + 1
            for r in requests(tables_dir, log, "register"):
                value = strip(r[field])
                if field == "username" and value == "":
                    continue
                if fold(value) in counts:
                    out.add((log, r["seq"], field, counts[fold(value)]))
    return out


def failed_logins(tables_dir):
    outcome = verify_logins(tables_dir)
    out = {}
    for a in requests(tables_dir, "login_attempts"):
        day = a["attempted_at"].astimezone(__import__("datetime").timezone.utc).date()
        key = (day, strip(a["username"]))
        n, f, u = out.get(key, (0, 0, 0))
        o = outcome[a["seq"]][0]
        out[key] = (n + 1, f + (o != "ok"), u + (o == "unknown_user"))
    return out


def new_pairs(tables_dir):
    held = {(e["participant_id"], e["course_id"]) for e in rows(tables_dir, "enrollments")}
    out = {}
    for r in requests(tables_dir, "enrollment_requests", "enroll"):
        p, c = parse_int(r["participant_id"]), parse_int(r["course_id"])
        if p is None or c is None or (p, c) in held:
            continue
        first, n = out.get((p, c), (r["seq"], 0))
        out[(p, c)] = (min(first, r["seq"]), n + 1)
    return out
