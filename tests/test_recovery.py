"""Retried dead letters, the rescored ledger and rule decisions on small rows worked out by hand."""

from datetime import datetime, timezone
from decimal import Decimal

from fraudlens.operators import recovery as rc
from fraudlens.operators import rules as rl
from fraudlens.plans import jobs
from fraudlens.sources.tables import SCHEMAS, read_table


def at(second: int) -> datetime:
    return datetime(2025, 3, 3, 14, 0, second, tzinfo=timezone.utc)


def letter(transaction_id: str, amount: str, rest: str = "") -> str:
    return (f'{{"transaction_id":"{transaction_id}","card_id":"CARD-1","amount":{amount},'
            f'"timestamp":"2025-03-03T14:00:00Z","location":"Oslo","merchant_category":"grocery"}}{rest}')


def test_each_dead_letter_has_one_outcome(spark):
    # made-up letters, most of them spoilt on purpose
    texts = {"a": letter("t1", "10.005"), "b": letter("t1", "10.005"), "c": letter("t2", "1e13"),
             "d": letter("t3", "5", " {}"), "e": letter("t4", "-5"), "f": letter("stored", "5"),
             "g": letter("t5", "Infinity"), "h": letter("t6", "NaN"), "i": "[1]", "j": letter("t7", "9999999999999.99")}
    letters = spark.createDataFrame(
        [(id, text, "ValidationError", None, at(50 - i), "t", 0, i) for i, (id, text) in enumerate(texts.items())],
        SCHEMAS["dead_letters"])
    ledger = spark.createDataFrame([("stored",)], "transaction_id string")
    got = {r.id: r for r in rc.retry_dead_letters(letters, ledger, lambda df: df).collect()}
    assert {id: r.outcome for id, r in got.items()} == {
        "a": "duplicate", "b": "recovered", "c": "unstorable", "d": "rejected", "e": "rejected", "f": "duplicate",
        "g": "unstorable", "h": "rejected", "i": "rejected", "j": "recovered"}
    assert got["e"].failed_fields == ["amount"] == got["h"].failed_fields
    assert got["d"].failed_fields is None and got["b"].failed_fields is None
    assert (got["b"].transaction_id, got["b"].amount) == ("t1", Decimal("10.01"))
    assert got["a"].transaction_id is None and got["c"].amount is None


def test_retry_job_stores_nothing_twice(spark, sf0001, scratch_dir):
    first = jobs.retry_dead_letters(spark, sf0001, scratch_dir, "one")
    stored = spark.read.parquet(f"{scratch_dir}/card_ledger")
    kept = spark.read.parquet(f"{scratch_dir}/dead_letters")
    letters = read_table(spark, sf0001, "dead_letters").count()
    assert stored.count() == first["recovered"] > 0
    assert kept.count() == letters - first["recovered"] and sum(first.values()) == letters
    assert jobs.retry_dead_letters(spark, sf0001, scratch_dir, "one") == first
    again = jobs.retry_dead_letters(spark, sf0001, scratch_dir, "two")
    assert "recovered" not in again
    left = spark.read.parquet(f"{scratch_dir}/dead_letters")
    recovered = spark.read.parquet(f"{scratch_dir}/retried").filter("outcome = 'recovered'")
    assert left.count() == left.select("id").distinct().count() == letters - first["recovered"]
    assert left.join(recovered, "id").count() == 0
    ledger = spark.read.schema(SCHEMAS["card_ledger"]).parquet(f"{scratch_dir}/card_ledger")
    assert ledger.count() == ledger.select("transaction_id").distinct().count() == first["recovered"]


def test_rescored_ledger_names_the_decisions_that_change(spark):
    def row(i: int, card: str, flagged: bool | None, location: str | None = "Oslo") -> tuple:
        return (f"t{i}", card, Decimal("20.00"), at(i), None if i % 2 else at(i), location, "grocery", flagged)

    rows = [row(i, "busy", i == 7) for i in range(8)] + [row(20, "calm", True), row(21, "calm", None),
                                                          row(22, "calm", False, None)]
    ledger = spark.createDataFrame(rows, "transaction_id string, card_id string, amount decimal(15,2), "
                                         "timestamp timestamp, created_at timestamp, location string, "
                                         "merchant_category string, is_fraud boolean")
    got = {r.transaction_id: r for r in rc.rescore_ledger(ledger, lambda df: df).collect()}
    assert "t22" not in got and len(got) == 10
    assert [got[f"t{i}"].velocity_count for i in range(8)] == list(range(1, 9))
    assert [got[f"t{i}"].change for i in (0, 5, 6, 7, 20, 21)] == ["same", "new", "new", "same", "dropped", "same"]
    assert got["t0"].fraud_score == 0 and got["t0"].risk_level is None and got["t7"].fraud_score > 0


def test_the_rule_with_the_lowest_priority_number_decides(spark):
    rows = [("t1", "r1", "A", "review", Decimal("2.00"), 10), ("t1", "r2", "B", "block", None, 5),
            ("t2", "r3", "C", "flag", Decimal("1.50"), None), ("t2", "r4", "D", "block", Decimal("3.00"), 100),
            ("t3", "r6", "F", "flag", Decimal("1.00"), 1), ("t3", "r5", "E", "block", None, 1)]
    hits = spark.createDataFrame(rows, "transaction_id string, rule_id string, rule_name string, action string, "
                                       "risk_weight decimal(5,2), priority int")
    got = {r.transaction_id: tuple(r)[1:] for r in rl.rule_decisions(hits).collect()}
    assert got == {"t1": ("block", "r2", "B", 2, Decimal("3.00")), "t2": ("block", "r4", "D", 2, Decimal("4.50")),
                   "t3": ("block", "r5", "E", 2, Decimal("2.00"))}


def test_refreshed_snapshots_are_stable(spark, sf0001, scratch_dir):
    jobs.refresh_card_holders(spark, sf0001, f"{scratch_dir}/card_holders.parquet")
    jobs.refresh_rule_counters(spark, sf0001, f"{scratch_dir}/rule_book.parquet")
    holders = read_table(spark, scratch_dir, "card_holders")
    rules = read_table(spark, scratch_dir, "rule_book")
    assert holders.count() == holders.select("card_id").distinct().count()
    assert holders.count() >= read_table(spark, sf0001, "card_holders").count()
    assert rules.select("id").exceptAll(read_table(spark, sf0001, "rule_book").select("id")).count() == 0
