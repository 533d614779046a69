"""Investigation cases: the command log replayed as set operations, and case views.

The case service changes one case per request. Here a whole log of requests
``(seq, case_id, at, kind, fields...)`` is applied at once. Patch, assign and resolve write
overlapping fields, so each command is turned into per-field writes and, per case and field,
the write with the highest ``seq`` wins (``max_by``). A command applies only when its case is
stored or was created by a lower ``seq``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.functions.cases import case_number, sla_due
from fraudlens.functions.parsing import round_half_up_decimal

PATCH_FIELDS = ["title", "description", "priority", "status", "category", "assigned_to", "resolution",
                "resolution_notes"]


def valid_creates(commands: DataFrame) -> DataFrame:
    """Create commands with a 1-255 character title; the lowest seq per case id wins."""
    creates = commands.filter((F.col("kind") == "create") & F.length("title").between(1, 255))
    first = Window.partitionBy("case_id").orderBy("seq")
    return creates.withColumn("_n", F.row_number().over(first)).filter("_n = 1").drop("_n")


def create_cases(commands: DataFrame) -> DataFrame:
    """New open cases from create commands, with defaults and SLA deadlines."""
    c = valid_creates(commands)
    priority = F.coalesce(F.col("priority"), F.lit("medium"))
    amount = round_half_up_decimal(F.coalesce(F.col("total_amount"), F.lit(0.0)), 15, 2)
    return c.select(
        F.col("case_id").alias("id"), "title", "description", "alert_id", "customer_id", "card_id",
        priority.alias("priority"), F.lit("open").alias("status"), "category",
        amount.alias("total_amount"), amount.alias("potential_loss"),
        sla_due(priority, F.col("at")).alias("sla_due_at"), F.col("at").alias("created_at"))


def applied_commands(cases: DataFrame, commands: DataFrame) -> DataFrame:
    """Commands whose case is stored or created by a lower seq, with ``is_new_case`` on creates
    that open a case; repeated creates and creates of stored ids are dropped."""
    stored = cases.select(F.col("id").alias("case_id")).distinct().withColumn("_stored", F.lit(True))
    winners = (valid_creates(commands).join(stored, "case_id", "left_anti")
               .select("case_id", F.col("seq").alias("_create_seq")))
    tagged = (commands.join(stored, "case_id", "left").join(winners, "case_id", "left"))
    applies = F.coalesce(F.col("_stored"), F.lit(False)) | (F.col("seq") > F.col("_create_seq"))
    is_new = (F.col("kind") == "create") & (F.col("seq") == F.col("_create_seq"))
    return (tagged.withColumn("is_new_case", F.coalesce(is_new, F.lit(False)))
            .filter(F.coalesce(applies, F.lit(False)) | F.col("is_new_case"))
            .filter((F.col("kind") != "create") | F.col("is_new_case"))
            .drop("_stored", "_create_seq"))


def _writes(kind: Column) -> dict[str, tuple[Column, Column]]:
    """Per field: (is written by this command, value written)."""
    at = F.col("at")
    create = kind == "create"
    patch = kind == "patch"
    assign = kind == "assign"
    resolve = kind == "resolve"
    priority = F.coalesce(F.col("priority"), F.lit("medium"))
    amount = round_half_up_decimal(F.coalesce(F.col("total_amount"), F.lit(0.0)), 15, 2)
    w: dict[str, tuple[Column, Column]] = {}
    for f in PATCH_FIELDS:
        w[f] = (patch & F.col(f).isNotNull(), F.col(f))
    w["title"] = (w["title"][0] | create, F.col("title"))
    w["description"] = (w["description"][0] | create, F.col("description"))
    w["category"] = (w["category"][0] | create, F.col("category"))
    w["priority"] = (w["priority"][0] | create, F.when(create, priority).otherwise(F.col("priority")))
    w["status"] = (w["status"][0] | create | assign | resolve,
                   F.when(create, F.lit("open")).when(assign, F.lit("investigating"))
                   .when(resolve, F.lit("resolved")).otherwise(F.col("status")))
    w["assigned_to"] = (w["assigned_to"][0] | assign, F.col("assigned_to"))
    w["resolution"] = (w["resolution"][0] | resolve, F.col("resolution"))
    w["resolution_notes"] = (w["resolution_notes"][0] | resolve, F.col("resolution_notes"))
    w["assigned_at"] = (assign, at)
    w["resolved_at"] = (resolve, at)
    any_patch = F.lit(False)
    for f in PATCH_FIELDS:
        any_patch = any_patch | F.col(f).isNotNull()
    w["updated_at"] = (create | assign | resolve | (patch & any_patch), at)
    w["sla_due_at"] = (create, sla_due(priority, at))
    w["total_amount"] = (create, amount)
    w["potential_loss"] = (create, amount)
    w["created_at"] = (create, at)
    for f in ("alert_id", "customer_id", "card_id"):
        w[f] = (create, F.col(f))
    return w


SNAPSHOT_FIELDS = ["title", "description", "priority", "status", "category", "assigned_to", "assigned_at",
                   "resolution", "resolution_notes", "resolved_at", "sla_due_at", "total_amount",
                   "potential_loss", "created_at", "updated_at", "alert_id", "customer_id", "card_id"]


def merge_commands(cases: DataFrame, applied: DataFrame, fields: list[str] = SNAPSHOT_FIELDS) -> DataFrame:
    """Snapshot after the applied commands: per field the highest-seq write, else the stored value."""
    writes = _writes(F.col("kind"))
    last = []
    for f in fields:
        written, value = writes[f]
        order = F.when(written, F.col("seq"))
        last.append(F.max(order).alias(f"_w_{f}"))
        last.append(F.max_by(value, order).alias(f"_v_{f}"))
    latest = applied.groupBy("case_id").agg(*last).withColumnRenamed("case_id", "id")
    stored = cases.select("id", *[c for c in cases.columns if c != "id"])
    created_ids = applied.filter("is_new_case").select(F.col("case_id").alias("id"))
    base = stored.unionByName(created_ids, allowMissingColumns=True)
    merged = base.join(latest, "id", "left")
    out = [F.col("id")]
    for c in base.columns:
        if c == "id":
            continue
        if c in fields:
            out.append(F.when(F.col(f"_w_{c}").isNotNull(), F.col(f"_v_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return merged.select(*out)


def apply_case_commands(cases: DataFrame, commands: DataFrame) -> DataFrame:
    return case_snapshot(merge_commands(cases, applied_commands(cases, commands)))


def case_snapshot(merged: DataFrame) -> DataFrame:
    """The columns of merged cases that the workflow maintains."""
    return merged.select("id", "title", "description", "priority", "status", "category", "assigned_to",
                         "assigned_at", "resolution", "resolution_notes", "resolved_at", "sla_due_at",
                         "total_amount", "created_at", "updated_at")


def _apply_kind(cases: DataFrame, commands: DataFrame, kind: str, fields: list[str]) -> DataFrame:
    stored_ids = cases.select(F.col("id").alias("case_id"))
    applied = (commands.filter(F.col("kind") == kind).join(stored_ids, "case_id", "left_semi")
               .withColumn("is_new_case", F.lit(False)))
    return merge_commands(cases, applied, fields)


def patch_cases(cases: DataFrame, commands: DataFrame) -> DataFrame:
    out = _apply_kind(cases, commands, "patch", PATCH_FIELDS + ["updated_at"])
    return out.select("id", *PATCH_FIELDS, "assigned_at", "resolved_at", "sla_due_at", "updated_at")


def assign_cases(cases: DataFrame, commands: DataFrame) -> DataFrame:
    out = _apply_kind(cases, commands, "assign", ["assigned_to", "assigned_at", "status", "updated_at"])
    return out.select("id", "assigned_to", "assigned_at", "status", "updated_at")


def resolve_cases(cases: DataFrame, commands: DataFrame) -> DataFrame:
    out = _apply_kind(cases, commands, "resolve",
                      ["status", "resolution", "resolution_notes", "resolved_at", "updated_at"])
    return out.select("id", "status", "resolution", "resolution_notes", "resolved_at", "updated_at")


def system_admin(analysts: DataFrame) -> DataFrame:
    """One row: the id of the admin with the smallest id (null when there is none)."""
    return analysts.agg(F.min(F.when(F.col("role") == "admin", F.col("id"))).alias("admin_id"))


def add_case_comments(cases: DataFrame, commands: DataFrame, analysts: DataFrame) -> DataFrame:
    applied = applied_commands(cases, commands)
    comments = applied.filter((F.col("kind") == "comment") & (F.length("content") >= 1))
    return comments.crossJoin(system_admin(analysts)).select(
        "seq", "case_id", F.col("admin_id").alias("user_id"), "content",
        F.coalesce("is_internal", F.lit(True)).alias("is_internal"), F.col("at").alias("created_at"))


def last_write_before(df: DataFrame, columns: list[str], key: str = "case_id", order: str = "seq",
                      block: int = 1_000_000) -> DataFrame:
    """Adds ``_prev_<c>``: the last non-null ``c`` of the same key at a lower ``order``.

    A segmented scan: the order is cut into blocks of ``block`` values, the scan runs inside
    each (key, block) and the last value of earlier blocks is carried in from a small per-block
    summary, so a busy key is spread over as many tasks as it has blocks.
    """
    blocked = df.withColumn("_blk", F.floor(F.col(order) / F.lit(block)))
    inside = Window.partitionBy(key, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    for c in columns:
        blocked = blocked.withColumn(f"_in_{c}", F.last(c, ignorenulls=True).over(inside))
    summary = blocked.groupBy(key, "_blk").agg(*[F.max_by(c, F.when(F.col(c).isNotNull(), F.col(order)))
                                                 .alias(f"_last_{c}") for c in columns])
    earlier = Window.partitionBy(key).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(key, "_blk", *[F.last(f"_last_{c}", ignorenulls=True).over(earlier).alias(f"_carry_{c}")
                                          for c in columns])
    out = blocked.join(carry, [key, "_blk"], "left")
    for c in columns:
        out = out.withColumn(f"_prev_{c}", F.coalesce(F.col(f"_in_{c}"), F.col(f"_carry_{c}")))
    return out.drop("_blk", *[f"_in_{c}" for c in columns], *[f"_carry_{c}" for c in columns])


def case_activity_log(cases: DataFrame, commands: DataFrame, analysts: DataFrame,
                      block: int = 1_000_000) -> DataFrame:
    """Audit rows of the replay: created, status_changed, assigned, resolved, commented.

    The status and assignee before each command come from ``last_write_before``."""
    applied = applied_commands(cases, commands)
    writes = _writes(F.col("kind"))
    stored = cases.select(F.col("id").alias("case_id"), F.col("status").alias("_stored_status"),
                          F.col("assigned_to").alias("_stored_assignee"))
    state = (applied.join(stored, "case_id", "left")
             .withColumn("_status_w", F.when(writes["status"][0], F.struct(writes["status"][1].alias("v"))))
             .withColumn("_assignee_w", F.when(writes["assigned_to"][0],
                                               F.struct(writes["assigned_to"][1].alias("v")))))
    state = last_write_before(state, ["_status_w", "_assignee_w"], block=block)
    prev_status = F.coalesce(F.col("_prev__status_w")["v"], F.col("_stored_status"))
    prev_assignee = F.when(F.col("_prev__assignee_w").isNotNull(), F.col("_prev__assignee_w")["v"]) \
        .otherwise(F.col("_stored_assignee"))
    state = state.withColumn("_old_status", prev_status).withColumn("_old_assignee", prev_assignee)
    admin = system_admin(analysts)
    kind = F.col("kind")
    null = F.lit(None).cast("string")

    def entry(action: str, when: Column, user: Column, old: Column, new: Column) -> Column:
        return F.when(when, F.struct(F.lit(action).alias("action"), user.alias("user_id"),
                                     old.alias("old_value"), new.alias("new_value")))

    entries = F.array(
        entry("created", kind == "create", null, null, null),
        entry("status_changed", (kind == "patch") & F.col("status").isNotNull(), null,
              F.col("_old_status"), F.col("status")),
        entry("assigned", (kind == "patch") & F.col("assigned_to").isNotNull(), null,
              F.coalesce(F.col("_old_assignee"), F.lit("None")), F.col("assigned_to")),
        entry("assigned", kind == "assign", F.col("assigned_to"), null, null),
        entry("resolved", kind == "resolve", null, null, F.col("resolution")),
        entry("commented", (kind == "comment") & (F.length("content") >= 1), F.col("admin_id"), null, null),
    )
    return (state.crossJoin(admin)
            .select("seq", "case_id", F.col("at").alias("created_at"), F.explode(F.array_compact(entries)).alias("e"))
            .select("seq", "case_id", "e.action", "e.user_id", "e.old_value", "e.new_value", "created_at"))


def active_analysts(analysts: DataFrame) -> DataFrame:
    return (analysts.filter(F.coalesce(F.col("is_active"), F.lit(False)) & F.col("role").isin("analyst", "admin"))
            .select("id", "full_name", "email", "department").orderBy("full_name", "id"))


def _names(analysts: DataFrame, key: str, name: str) -> DataFrame:
    return analysts.select(F.col("id").alias(key), F.col("full_name").alias(name))


def list_cases(cases: DataFrame, analysts: DataFrame, status: str | None = None, priority: str | None = None,
               assigned_to: str | None = None, limit: int = 50, offset: int = 0) -> DataFrame:
    if not 1 <= limit <= 200:
        raise ValueError("limit must be between 1 and 200")
    if offset < 0:
        raise ValueError("offset must not be negative")
    page = cases
    for column, value in (("status", status), ("priority", priority), ("assigned_to", assigned_to)):
        if value is not None:
            page = page.filter(F.col(column) == value)
    page = page.orderBy(F.col("created_at").desc(), "id").offset(offset).limit(limit)
    return (page.join(_names(analysts, "assigned_to", "assigned_name"), "assigned_to", "left")
            .select("id", "case_number", "title", "priority", "status", "category", "card_id", "total_amount",
                    "assigned_to", "assigned_name", "sla_due_at", "created_at")
            .orderBy(F.col("created_at").desc(), "id"))


def case_details(cases: DataFrame, analysts: DataFrame, ids: DataFrame) -> DataFrame:
    """Cases whose id is in ``ids`` (a one-column DataFrame ``id``), with the assignee's name."""
    found = cases.join(ids.select("id").distinct(), "id", "left_semi")
    return (found.join(_names(analysts, "assigned_to", "assigned_name"), "assigned_to", "left")
            .select("id", "case_number", "title", "description", "priority", "status", "category", "card_id",
                    "total_amount", "potential_loss", "recovered_amount", "assigned_to", "assigned_name",
                    "sla_due_at", "sla_breached", "created_at", "updated_at"))


def case_comment_view(notes: DataFrame, analysts: DataFrame, ids: DataFrame) -> DataFrame:
    picked = notes.join(ids.select(F.col("id").alias("case_id")).distinct(), "case_id", "left_semi")
    return (picked.join(_names(analysts, "user_id", "user_name"), "user_id", "inner")
            .select("id", "case_id", "user_id", "user_name", "content", "is_internal", "attachments", "created_at")
            .orderBy(F.col("created_at").desc(), "id"))


def case_timeline(trail: DataFrame, analysts: DataFrame, ids: DataFrame) -> DataFrame:
    picked = trail.join(ids.select(F.col("id").alias("case_id")).distinct(), "case_id", "left_semi")
    return (picked.join(_names(analysts, "user_id", "user_name"), "user_id", "left")
            .select("id", "case_id", "user_id", "user_name", "action", "old_value", "new_value", "metadata",
                    "created_at")
            .orderBy(F.col("created_at").desc(), "id"))


def open_auto_cases(alerts: DataFrame, cases: DataFrame) -> DataFrame:
    """One open case per HIGH or CRITICAL alert that has none yet."""
    pending = (alerts.filter(F.col("risk_level").isin("HIGH", "CRITICAL"))
               .join(cases.select(F.col("alert_id").alias("id")).filter(F.col("id").isNotNull()), "id", "left_anti"))
    return pending.select(
        F.col("id").alias("alert_id"),
        F.concat(F.lit("Fraud Alert: "), F.col("risk_level"), F.lit(" - $"),
                 F.col("amount").cast("decimal(15,2)").cast("string")).alias("title"),
        F.concat(F.lit("Auto-created for "), F.col("fraud_reason")).alias("description"),
        "card_id",
        F.lower("risk_level").alias("priority"),
        F.lit("open").alias("status"),
        F.when(F.coalesce(F.col("velocity_triggered"), F.lit(False)), F.lit("velocity_fraud"))
        .otherwise(F.lit("suspicious_activity")).alias("category"),
        F.col("amount").alias("total_amount"), F.col("amount").alias("potential_loss"),
        F.lit(None).cast("string").alias("customer_id"), F.lit(None).cast("timestamp").alias("sla_due_at"),
        F.col("detected_at").alias("created_at"))


def next_case_number(cases: DataFrame) -> DataFrame:
    """One row: one more than the largest number after the last '-' of any stored case number."""
    number = F.regexp_extract("case_number", r"-(\d+)$", 1)
    return cases.agg(F.coalesce(F.max(F.when(number != "", number.cast("bigint"))), F.lit(0)).alias("_last")) \
        .select((F.col("_last") + 1).alias("start"))


def case_numbers(new_cases: DataFrame, cases: DataFrame, start: int | None = None) -> DataFrame:
    """Numbers for new cases in (created_at, alert_id) order from one never-resetting sequence.

    Cases are ranked within one write time and the first two characters of their alert id, then
    shifted by the counts before them, so no single task orders all new cases, even if they share
    their write time.
    """
    keyed = new_cases.select("alert_id", "created_at", F.substring("alert_id", 1, 2).alias("_prefix"))
    within = keyed.withColumn("_rank", F.row_number().over(
        Window.partitionBy("created_at", "_prefix").orderBy("alert_id")))
    earlier = (Window.unboundedPreceding, -1)
    cells = keyed.groupBy(F.date_trunc("hour", "created_at").alias("_hour"), "created_at", "_prefix").agg(
        F.count(F.lit(1)).alias("_n"))
    hours = cells.groupBy("_hour").agg(F.sum("_n").alias("_n")).select(
        F.col("_hour").alias("_h"), F.sum("_n").over(Window.orderBy("_hour").rowsBetween(*earlier)).alias("_hours"))
    cells = cells.withColumn("_cells", F.sum("_n").over(
        Window.partitionBy("_hour").orderBy("created_at", "_prefix").rowsBetween(*earlier)))
    offsets = cells.join(hours, F.col("_hour").eqNullSafe(F.col("_h"))).select(
        F.col("created_at").alias("_at"), F.col("_prefix").alias("_p"),
        (F.coalesce("_cells", F.lit(0)) + F.coalesce("_hours", F.lit(0))).alias("_before"))
    first = (F.lit(start).alias("start") if start is not None else None)
    begin = cases.sparkSession.range(1).select(first) if first is not None else next_case_number(cases)
    same_cell = F.col("created_at").eqNullSafe(F.col("_at")) & F.col("_prefix").eqNullSafe(F.col("_p"))
    numbered = within.join(offsets, same_cell).crossJoin(begin)
    number = F.col("start") + F.col("_before") + F.col("_rank") - 1
    return numbered.select("alert_id", case_number(F.col("created_at"), number).alias("case_number"))


# Reference SQL (DuckDB dialect, tables registered as views under their names) for the case views.
ACTIVE_ANALYSTS_SQL = """
SELECT id, full_name, email, department FROM analysts
WHERE is_active AND role IN ('analyst', 'admin') ORDER BY full_name, id
"""

LIST_CASES_SQL = """
SELECT c.id, c.case_number, c.title, c.priority, c.status, c.category, c.card_id, c.total_amount,
       c.assigned_to, a.full_name AS assigned_name, c.sla_due_at, c.created_at
FROM (SELECT * FROM fraud_cases ORDER BY created_at DESC NULLS LAST, id LIMIT 50) c
LEFT JOIN analysts a ON a.id = c.assigned_to ORDER BY c.created_at DESC NULLS LAST, c.id
"""

CASE_DETAILS_SQL = """
SELECT c.id, c.case_number, c.title, c.description, c.priority, c.status, c.category, c.card_id,
       c.total_amount, c.potential_loss, c.recovered_amount, c.assigned_to, a.full_name AS assigned_name,
       c.sla_due_at, c.sla_breached, c.created_at, c.updated_at
FROM fraud_cases c LEFT JOIN analysts a ON a.id = c.assigned_to
WHERE c.id IN (SELECT case_id FROM case_commands)
"""

CASE_COMMENT_VIEW_SQL = """
SELECT n.id, n.case_id, n.user_id, a.full_name AS user_name, n.content, n.is_internal, n.attachments, n.created_at
FROM case_notes n JOIN analysts a ON a.id = n.user_id
WHERE n.case_id IN (SELECT id FROM fraud_cases) ORDER BY n.created_at DESC, n.id
"""

CASE_TIMELINE_SQL = """
SELECT t.id, t.case_id, t.user_id, a.full_name AS user_name, t.action, t.old_value, t.new_value, t.metadata,
       t.created_at
FROM case_trail t LEFT JOIN analysts a ON a.id = t.user_id
WHERE t.case_id IN (SELECT id FROM fraud_cases) ORDER BY t.created_at DESC, t.id
"""

SLA_BREACHES_SQL = """
SELECT id, coalesce(sla_due_at, created_at + to_hours(CASE priority WHEN 'critical' THEN 2 WHEN 'high' THEN 8
         WHEN 'medium' THEN 24 WHEN 'low' THEN 72 ELSE 24 END)) AS due_at,
       coalesce(resolved_at, TIMESTAMPTZ '2025-03-02 18:00:00+00') > coalesce(sla_due_at, created_at + to_hours(
         CASE priority WHEN 'critical' THEN 2 WHEN 'high' THEN 8 WHEN 'medium' THEN 24 WHEN 'low' THEN 72
         ELSE 24 END)) AS sla_breached
FROM fraud_cases
"""

OPEN_AUTO_CASES_SQL = """
SELECT a.id AS alert_id, 'Fraud Alert: ' || a.risk_level || ' - $' || printf('%.2f', a.amount) AS title,
       'Auto-created for ' || a.fraud_reason AS description, a.card_id, lower(a.risk_level) AS priority,
       'open' AS status, CASE WHEN a.velocity_triggered THEN 'velocity_fraud' ELSE 'suspicious_activity' END
       AS category, a.amount AS total_amount, a.amount AS potential_loss, NULL AS customer_id,
       NULL AS sla_due_at, a.detected_at AS created_at
FROM alert_log a
WHERE a.risk_level IN ('HIGH', 'CRITICAL')
  AND a.id NOT IN (SELECT alert_id FROM fraud_cases WHERE alert_id IS NOT NULL)
"""

CREATE_CASES_SQL = """
SELECT case_id AS id, title, description, alert_id, customer_id, card_id, coalesce(priority, 'medium') AS priority,
       'open' AS status, category, round(coalesce(total_amount, 0), 2) AS total_amount,
       round(coalesce(total_amount, 0), 2) AS potential_loss,
       "at" + to_hours(CASE coalesce(priority, 'medium') WHEN 'critical' THEN 2 WHEN 'high' THEN 8
         WHEN 'medium' THEN 24 WHEN 'low' THEN 72 ELSE 24 END) AS sla_due_at, "at" AS created_at
FROM (SELECT *, row_number() OVER (PARTITION BY case_id ORDER BY seq) AS n FROM case_commands
      WHERE kind = 'create' AND length(title) BETWEEN 1 AND 255)
WHERE n = 1
"""

ASSIGN_CASES_SQL = """
WITH last AS (
  SELECT case_id, arg_max(assigned_to, seq) AS assigned_to, arg_max("at", seq) AS at FROM case_commands
  WHERE kind = 'assign' GROUP BY case_id)
SELECT c.id, CASE WHEN l.case_id IS NULL THEN c.assigned_to ELSE l.assigned_to END AS assigned_to,
       CASE WHEN l.case_id IS NULL THEN c.assigned_at ELSE l.at END AS assigned_at,
       CASE WHEN l.case_id IS NULL THEN c.status ELSE 'investigating' END AS status,
       CASE WHEN l.case_id IS NULL THEN c.updated_at ELSE l.at END AS updated_at
FROM fraud_cases c LEFT JOIN last l ON l.case_id = c.id
"""

RESOLVE_CASES_SQL = """
WITH last AS (
  SELECT case_id, arg_max(resolution, seq) AS resolution, arg_max(resolution_notes, seq) AS notes,
         arg_max("at", seq) AS at, max(seq) AS seq FROM case_commands WHERE kind = 'resolve' GROUP BY case_id),
pick AS (SELECT l.case_id, r.resolution, r.resolution_notes AS notes, l.at FROM last l
         JOIN case_commands r ON r.seq = l.seq)
SELECT c.id, CASE WHEN p.case_id IS NULL THEN c.status ELSE 'resolved' END AS status,
       CASE WHEN p.case_id IS NULL THEN c.resolution ELSE p.resolution END AS resolution,
       CASE WHEN p.case_id IS NULL THEN c.resolution_notes ELSE p.notes END AS resolution_notes,
       CASE WHEN p.case_id IS NULL THEN c.resolved_at ELSE p.at END AS resolved_at,
       CASE WHEN p.case_id IS NULL THEN c.updated_at ELSE p.at END AS updated_at
FROM fraud_cases c LEFT JOIN pick p ON p.case_id = c.id
"""
