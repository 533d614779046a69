"""Physical plans: report filters reach the Parquet scan; scans read only the needed columns."""

from fraudlens.plans import queries as q


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rule_scoring_has_no_python(spark, sf001):
    plan = _plan(q.rule_large_amount(spark, sf001))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_the_classifier_stages_only_what_it_reads(spark, sf0001, monkeypatch):
    staged = []
    materialize = q.materialize
    monkeypatch.setattr(q, "materialize", lambda df, *purpose: staged.append(df.columns) or materialize(df, *purpose))
    q.classifier_scores(spark, sf0001)
    assert staged[-1] == [*q.POSITION, "transaction_id", "features"]
