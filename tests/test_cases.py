"""The case command replay against a sequential, one-command-at-a-time application."""

from datetime import timedelta

import pandas as pd

from fraudlens.operators import cases as cs
from fraudlens.sources.tables import read_table

SLA = {"critical": 2, "high": 8, "medium": 24, "low": 72}
FIELDS = ["title", "description", "priority", "status", "category", "assigned_to", "resolution", "resolution_notes"]


def _sequential(cases: pd.DataFrame, commands: pd.DataFrame, admin):
    state = {r["id"]: dict(r) for r in cases.to_dict("records")}
    log, comments = [], []
    for c in commands.sort_values("seq").to_dict("records"):
        cid, kind, at = c["case_id"], c["kind"], c["at"]

        def val(k):
            v = c[k]
            return None if v is None or (isinstance(v, float) and v != v) else v
        if kind == "create":
            title = val("title")
            if cid in state or title is None or not 1 <= len(title) <= 255:
                continue
            prio = val("priority") or "medium"
            amount = round(val("total_amount") or 0.0, 2)
            state[cid] = {"id": cid, "title": title, "description": val("description"), "priority": prio,
                          "status": "open", "category": val("category"), "assigned_to": None, "assigned_at": None,
                          "resolution": None, "resolution_notes": None, "resolved_at": None,
                          "sla_due_at": at + timedelta(hours=SLA.get(prio, 24)), "total_amount": amount,
                          "created_at": at, "updated_at": at}
            log.append((c["seq"], "created", None, None, None))
            continue
        if cid not in state:
            continue
        s = state[cid]
        if kind == "patch":
            sent = {k: val(k) for k in FIELDS if val(k) is not None}
            if "status" in sent:
                log.append((c["seq"], "status_changed", None, s["status"], sent["status"]))
            if "assigned_to" in sent:
                log.append((c["seq"], "assigned", None, s["assigned_to"] or "None", sent["assigned_to"]))
            s.update(sent)
            if sent:
                s["updated_at"] = at
        elif kind == "assign":
            s.update(assigned_to=val("assigned_to"), assigned_at=at, status="investigating", updated_at=at)
            log.append((c["seq"], "assigned", val("assigned_to"), None, None))
        elif kind == "resolve":
            s.update(status="resolved", resolution=val("resolution"), resolution_notes=val("resolution_notes"),
                     resolved_at=at, updated_at=at)
            log.append((c["seq"], "resolved", None, None, val("resolution")))
        elif kind == "comment" and val("content") is not None and len(val("content")) >= 1:
            comments.append((c["seq"], cid, admin, c["content"], True if c["is_internal"] is None
                             or c["is_internal"] != c["is_internal"] else bool(c["is_internal"])))
            log.append((c["seq"], "commented", admin, None, None))
    return state, log, comments


def _norm(v):
    if v is None or v is pd.NaT or (isinstance(v, float) and v != v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
    if hasattr(v, "is_finite"):
        return float(v)
    return v


def test_replay_matches_sequential(spark, sf001, odd_dir):
    for tables in (sf001, odd_dir):
        cases = read_table(spark, tables, "fraud_cases")
        commands = read_table(spark, tables, "case_commands")
        analysts = read_table(spark, tables, "analysts")
        admins = analysts.filter("role = 'admin'").select("id").toPandas()["id"]
        admin = min(admins) if len(admins) else None
        state, log, comments = _sequential(cases.toPandas(), commands.toPandas(), admin)
        got = {r["id"]: r for r in cs.apply_case_commands(cases, commands).toPandas().to_dict("records")}
        assert set(got) == set(state)
        for cid, want in state.items():
            for k in ["title", "description", "priority", "status", "category", "assigned_to", "assigned_at",
                      "resolution", "resolution_notes", "resolved_at", "sla_due_at", "updated_at"]:
                assert _norm(got[cid][k]) == _norm(want[k]), (cid, k, got[cid][k], want[k])
            assert _norm(got[cid]["total_amount"]) == _norm(want["total_amount"]), cid
        trail = cs.case_activity_log(cases, commands, analysts).toPandas()
        got_log = sorted((r.seq, r.action, r.user_id, r.old_value, r.new_value) for r in trail.itertuples())
        assert got_log == sorted(log, key=lambda x: (x[0], x[1], str(x[2]), str(x[3]), str(x[4])))
        got_comments = sorted((r.seq, r.case_id, r.user_id, r.content, r.is_internal)
                              for r in cs.add_case_comments(cases, commands, analysts).toPandas().itertuples())
        assert got_comments == sorted(comments)


def test_case_numbers_continue_the_sequence(spark, sf001):
    cases = read_table(spark, sf001, "fraud_cases")
    alerts = read_table(spark, sf001, "alert_log")
    new = cs.open_auto_cases(alerts, cases)
    numbered = cs.case_numbers(new, cases).join(new, "alert_id").orderBy("created_at", "alert_id").toPandas()
    last = max(int(n.rsplit("-", 1)[1]) for n in cases.toPandas()["case_number"])
    numbers = [int(n.rsplit("-", 1)[1]) for n in numbered["case_number"]]
    assert numbers == list(range(last + 1, last + 1 + len(numbers)))
    for row in numbered.itertuples():
        assert row.case_number.split("-")[1] == row.created_at.strftime("%Y%m%d")
    big = cs.case_numbers(new, cases, start=123456).toPandas()
    assert all(len(n.rsplit("-", 1)[1]) == 6 for n in big["case_number"])


def test_activity_log_is_the_same_for_any_block(spark, sf001):
    cases = read_table(spark, sf001, "fraud_cases")
    commands = read_table(spark, sf001, "case_commands")
    analysts = read_table(spark, sf001, "analysts")
    whole = cs.case_activity_log(cases, commands, analysts)
    small = cs.case_activity_log(cases, commands, analysts, block=7)
    assert whole.count() == small.count()
    assert whole.exceptAll(small).count() == 0


def test_case_numbers_keep_cases_without_time(spark, odd_dir):
    cases = read_table(spark, odd_dir, "fraud_cases")
    new = cs.open_auto_cases(read_table(spark, odd_dir, "alert_log"), cases)
    numbered = cs.case_numbers(new, cases)
    assert numbered.count() == new.count()
    assert numbered.select("alert_id").distinct().count() == new.count()


def test_cases_of_one_write_time_are_numbered_by_alert(spark):
    from datetime import datetime

    ids = [f"{a}{b}{c}" for a in "0af" for b in "19" for c in "xyz"]
    times = [datetime(2025, 3, 1, 10), datetime(2025, 3, 1, 10, 30), datetime(2025, 3, 2)]
    rows = [(f"{id}{i}", at) for i, at in enumerate(times) for id in reversed(ids)]
    new = spark.createDataFrame(rows, "alert_id string, created_at timestamp")
    got = {r.alert_id: int(r.case_number.split("-")[-1])
           for r in cs.case_numbers(new, spark.createDataFrame([], "case_number string"), start=1).collect()}
    assert sorted(got, key=got.get) == [id for id, _ in sorted(rows, key=lambda r: (r[1], r[0]))]
    assert sorted(got.values()) == list(range(1, len(rows) + 1))
