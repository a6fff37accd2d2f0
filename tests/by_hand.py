"""A directory in plain dicts that takes one row or request at a time, to check the bulk jobs by."""

import json
import re
import string
from collections import Counter, defaultdict

from contactloom.functions.text import WHITE_SPACE
from contactloom.model import FLAT_FIELDS, TABLES
from contactloom.plans.requests import WRITE_ROUTES
from tests.folders import make_arrow_table


def to_natural_keys(tables):
    """The eight tables, given as lists of dicts, with every id replaced by what it stands for."""
    states = {row["state_id"]: row["code"] for row in tables["states"]}
    cities = {
        row["city_id"]: (row["name"], states[row["state_id"]])
        for row in tables["cities"]
    }
    companies = {row["company_id"]: row["name"] for row in tables["companies"]}
    departments = {row["department_id"]: row["name"] for row in tables["departments"]}
    emails = {row["contact_id"]: row["email"] for row in tables["contacts"]}
    return {
        "states": {row["code"]: row["name"] for row in tables["states"]},
        "cities": set(cities.values()),
        "companies": set(companies.values()),
        "departments": set(departments.values()),
        "contacts": {
            row["email"]: (
                row["first_name"],
                row["last_name"],
                companies.get(row["company_id"]),
                departments.get(row["department_id"]),
                row["created_at"],
                row["updated_at"],
            )
            for row in tables["contacts"]
        },
        "addresses": {
            emails[row["contact_id"]]: (
                row["address"],
                row["zip"],
                cities.get(row["city_id"]),
            )
            for row in tables["addresses"]
        },
        "phones": {
            (emails[r["contact_id"]], r["kind"]): r["number"] for r in tables["phones"]
        },
        "memberships": {
            (emails[row["contact_id"]], departments[row["department_id"]])
            for row in tables["memberships"]
        },
    }


def collect_snapshot(snapshot):
    return to_natural_keys(
        {name: [r.asDict() for r in snapshot.table(name).collect()] for name in TABLES}
    )


def parse_csv(text):
    """A file's records, or the reason for refusing it, read one character at a time."""
    if text is None:
        return "missing"
    records, record, field, quoted, at = [], [], None, False, 0
    while at < len(text):
        mark = next(
            (pair for pair in ('""', "\r\n") if text.startswith(pair, at)), text[at]
        )
        if mark == '""' and quoted:
            field += '"'
        elif mark[0] == '"':
            mark, field, quoted = '"', field or "", not quoted
        elif quoted or mark not in (",", "\n", "\r\n"):
            field = (field or "") + mark
        else:
            record, field = [*record, field], None
            if mark != ",":
                records, record = [*records, record], []
        at += len(mark)
    if quoted:
        return "unclosed_quote"
    if record or field is not None:
        records.append([*record, field])
    return (
        records[1:]
        if all(len(r) == len(FLAT_FIELDS) for r in records[1:])
        else "field_count"
    )


def normalized_email(raw):
    email = (raw or "").strip(WHITE_SPACE)
    local, _, domain = email.partition("@")
    alphanumeric = string.ascii_letters + string.digits
    runs, labels = local.split("."), domain.split(".")
    is_valid = (
        len(email) <= 254
        and len(local) <= 64
        and all(
            run and set(run) <= set(alphanumeric + "!#$%&'*+/=?^_`{|}~-")
            for run in runs
        )
        and len(labels) > 1
        and all(0 < len(label) < 64 and label == label.strip("-") for label in labels)
        and set(domain) <= set(alphanumeric + ".-")
        and domain[-1].isalpha()
    )
    return f"{local}@{domain.lower()}" if is_valid else None


def survivors(rows):
    """Per email key, the preferred cleaned row with its two counts."""
    groups = defaultdict(list)
    for raw in rows:
        row = {name: raw[name] and raw[name].strip(" ") for name in FLAT_FIELDS}
        row["state"] = row["state"] and row["state"].upper()
        if row["email"]:
            groups[row["email"].lower()].append(row)

    def folded(row):
        return row["department"] and row["department"].lower()

    def preference(row):
        def in_order(*names):
            return [(row[name] is None, row[name] or "") for name in names]

        return (
            not row["department"],
            -row["dept_count"],
            in_order("department"),
            not row["company_name"],
            not row["address"],
            in_order("email", *FLAT_FIELDS),
        )

    chosen = {}
    for key, group in groups.items():
        counts = Counter(map(folded, group))
        best = min(
            ({**row, "dept_count": counts[folded(row)]} for row in group),
            key=preference,
        )
        chosen[key] = {
            **best,
            "department": best["department"] or None,
            "source_rows": len(group),
        }
    return chosen


class _ValidationError(Exception):
    pass


def _raise_invalid(_):
    raise _ValidationError


class _RequestBody:
    def __init__(self, text):
        try:
            self.members = json.loads(text or "", parse_constant=_raise_invalid)
        except json.JSONDecodeError as error:
            raise _ValidationError from error
        if not isinstance(self.members, dict):
            raise _ValidationError

    def raw(self, name):
        value = self.members.get(name)
        return (
            value if value is None or isinstance(value, str) else _raise_invalid(value)
        )

    def text(self, name, pattern=".+", optional=False):
        if optional and self.raw(name) is None:
            return None
        value = (self.raw(name) or "").strip(WHITE_SPACE)
        return (
            value if re.fullmatch(pattern, value, re.DOTALL) else _raise_invalid(value)
        )

    def code(self, name, optional=False):
        value = self.text(name, "[A-Za-z]{2}", optional)
        return value and value.upper()

    def email(self):
        return normalized_email(self.raw("email")) or _raise_invalid(None)


class ReferenceDirectory:
    def __init__(self, tables):
        rows = {name: _as_dicts(name, tables.get(name, [])) for name in TABLES}
        self.tables = to_natural_keys(rows)
        codes = {row["state_id"]: row["code"] for row in rows["states"]}
        # The rows stored at the start, in the order in which one wish deletes them.
        self._deletable = {
            "contacts": {row["contact_id"]: row["email"] for row in rows["contacts"]},
            "companies": {row["company_id"]: row["name"] for row in rows["companies"]},
            "cities": {
                r["city_id"]: (r["name"], codes[r["state_id"]]) for r in rows["cities"]
            },
            "states": codes,
            "departments": {
                row["department_id"]: row["name"] for row in rows["departments"]
            },
        }

    def delete(self, wish):
        """Carry out one row of deletions, and return the tables and holders of those refused."""
        tables, refused = self.tables, []
        for table, names in self._deletable.items():
            row_id = wish.get(TABLES[table].id_column)
            if row_id not in names:
                continue
            holders = {"states": tables["cities"], "departments": tables["memberships"]}
            if held := sum(
                parent == names[row_id] for _, parent in holders.get(table, ())
            ):
                refused.append((table, held))
            else:
                self._remove(table, names.pop(row_id), wish["asked_at"])
        return refused

    def _remove(self, table, name, at):
        tables = self.tables
        if table in ("contacts", "states"):
            del tables[table][name]
        else:
            tables[table].remove(name)
        if table == "contacts":
            tables["addresses"].pop(name, None)
            tables["phones"] = {
                key: n for key, n in tables["phones"].items() if key[0] != name
            }
            tables["memberships"] = {
                pair for pair in tables["memberships"] if pair[0] != name
            }
        for email, (street, zip_code, city) in tables["addresses"].items():
            if table == "cities" and city == name:
                tables["addresses"][email] = street, zip_code, None
        slot = {"companies": 2, "departments": 3}.get(table)
        for email, row in tables["contacts"].items():
            if slot and row[slot] == name:
                tables["contacts"][email] = (*row[:slot], None, *row[slot + 1 : -1], at)

    def load(self, rows, at):
        """Load one batch, and say whether it was accepted."""
        kept = survivors(rows).values()
        if any(row["first_name"] is None or row["last_name"] is None for row in kept):
            return False
        for row in kept:
            email, city = row["email"], None
            if re.fullmatch("[A-Z]{2}", row["state"] or ""):
                self.tables["states"].setdefault(row["state"], row["state"])
                city = (row["city"], row["state"]) if row["city"] else None
            names = row["first_name"], row["last_name"]
            self._set_contact(
                email, *names, row["company_name"] or None, row["department"], at
            )
            self._set_address(email, row["address"] or None, row["zip"] or None, city)
            for kind, number in (
                ("principal", row["phone1"]),
                ("alterno", row["phone2"]),
            ):
                if number:
                    self.tables["phones"][email, kind] = number
        for row in rows:
            if department := (row["department"] or "").strip(" "):
                self.tables["departments"].add(department)
                key = (row["email"] or "").strip(" ").lower()
                reached = (
                    email for email in self.tables["contacts"] if email.lower() == key
                )
                self.tables["memberships"].update(
                    (email, department) for email in reached
                )
        return True

    def serve(self, request):
        """Apply one write request, and return the reason for rejecting it, if any."""
        try:
            return self._serve(request, request["route"], _RequestBody(request["body"]))
        except _ValidationError:
            return "invalid_field"

    def _serve(self, request, route, body):
        tables = self.tables
        if route in ("post_contact", "put_contact"):
            values = [body.text(name) for name in ("first_name", "last_name")]
            values += [
                body.text(name, optional=True) for name in ("company", "department")
            ]
            target = email = body.email()
            if route == "put_contact":
                target = normalized_email(request["param"]) or _raise_invalid(None)
            if target != email:
                return "key_mismatch"
            self._set_contact(email, *values, request["received_at"])
        elif route == "post_address":
            email = body.email()
            street = body.raw("address")
            zip_code = body.raw("zip")
            city = body.raw("city"), body.code("state", optional=True)
            if email not in tables["contacts"]:
                return "unknown_contact"
            if all(city) and city[1] not in tables["states"]:
                return "unknown_state"
            self._set_address(email, street, zip_code, city if all(city) else None)
        elif route == "post_phone":
            email = body.email()
            kind = body.text("kind")
            number = body.text("number", ".{5,}")
            if email not in tables["contacts"]:
                return "unknown_contact"
            tables["phones"][email, kind] = number
        elif route == "post_city":
            city = body.text("name"), body.code("state_code")
            if city[1] not in tables["states"]:
                return "unknown_state"
            tables["cities"].add(city)
        elif route == "post_state":
            tables["states"][body.code("code")] = body.text("name")
        else:
            tables["companies" if route == "post_company" else "departments"].add(
                body.text("name")
            )
        return None

    def _set_contact(self, email, first_name, last_name, company, department, at):
        contacts = self.tables["contacts"]
        created_at = contacts[email][-2] if email in contacts else at
        contacts[email] = (first_name, last_name, company, department, created_at, at)
        self.tables["companies"].update({company} - {None})
        self.tables["departments"].update({department} - {None})

    def _set_address(self, email, street, zip_code, city):
        self.tables["addresses"][email] = (street, zip_code, city)
        self.tables["cities"].update({city} - {None})


def simulate_loads(tables):
    """The tables after loading the staged batches one at a time."""
    directory = ReferenceDirectory(tables)
    for batch_no in sorted({row["batch_no"] for row in tables["staged_rows"]}):
        rows = [row for row in tables["staged_rows"] if row["batch_no"] == batch_no]
        directory.load(rows, max(row["loaded_at"] for row in rows))
    return directory.tables


def simulate_requests(tables):
    """The tables after serving the write requests one at a time, and each one's rejection."""
    directory = ReferenceDirectory(tables)
    writes = {
        row["seq"]: row
        for row in tables["api_requests"]
        if row["route"] in WRITE_ROUTES
    }
    reasons = {seq: directory.serve(writes[seq]) for seq in sorted(writes)}
    return directory.tables, reasons


def _as_dicts(name, rows):
    def naive(value):
        return value.replace(tzinfo=None) if hasattr(value, "tzinfo") else value

    return [
        {k: naive(v) for k, v in row.items()}
        for row in make_arrow_table(name, rows).to_pylist()
    ]
