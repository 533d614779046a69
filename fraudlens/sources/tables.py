"""Stored tables with their fixed schemas.

Every table is read with an explicit schema, never inferred, so a scan reads only the columns a
query keeps and filters reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SCHEMAS: dict[str, str] = {
    "txn_messages": "key binary, value binary, topic string, `partition` int, `offset` bigint, "
                    "`timestamp` timestamp, timestampType int",
    "card_ledger": "id string, transaction_id string, card_id string, amount decimal(15,2), "
                   "currency string, merchant_category string, merchant_name string, location string, "
                   "latitude decimal(10,7), longitude decimal(10,7), `timestamp` timestamp, "
                   "status string, fraud_score decimal(5,4), is_fraud boolean, "
                   "processing_time_ms decimal(10,3), created_at timestamp",
    "alert_log": "id string, transaction_id string, card_id string, amount decimal(15,2), "
                 "`timestamp` timestamp, location string, merchant_category string, "
                 "fraud_score decimal(5,4), fraud_reason string, risk_level string, "
                 "velocity_triggered boolean, velocity_count int, detected_at timestamp, "
                 "latency_ms decimal(10,3), model_version string, status string, reviewed_by string, "
                 "reviewed_at timestamp, resolution_notes string, created_at timestamp, "
                 "updated_at timestamp",
    "card_holders": "id string, card_id string, customer_name string, email string, phone string, "
                    "address string, city string, country string, risk_score decimal(5,2), "
                    "risk_level string, total_transactions int, total_spent decimal(15,2), "
                    "total_alerts int, first_transaction_at timestamp, last_transaction_at timestamp, "
                    "created_at timestamp, updated_at timestamp",
    "fraud_cases": "id string, case_number string, title string, description string, alert_id string, "
                   "customer_id string, card_id string, priority string, status string, category string, "
                   "total_amount decimal(15,2), potential_loss decimal(15,2), "
                   "recovered_amount decimal(15,2), assigned_to string, assigned_at timestamp, "
                   "escalated_to string, escalated_at timestamp, resolution string, "
                   "resolution_notes string, resolved_by string, resolved_at timestamp, "
                   "sla_due_at timestamp, sla_breached boolean, created_at timestamp, "
                   "updated_at timestamp",
    "case_commands": "seq bigint, case_id string, `at` timestamp, kind string, title string, "
                     "description string, alert_id string, customer_id string, card_id string, "
                     "priority string, status string, category string, total_amount double, "
                     "assigned_to string, resolution string, resolution_notes string, content string, "
                     "is_internal boolean",
    "case_notes": "id string, case_id string, user_id string, content string, is_internal boolean, "
                  "attachments string, created_at timestamp, updated_at timestamp",
    "case_trail": "id string, case_id string, user_id string, action string, old_value string, "
                  "new_value string, metadata string, created_at timestamp",
    "analysts": "id string, email string, full_name string, role string, department string, "
                "is_active boolean, created_at timestamp, updated_at timestamp",
    "rule_book": "id string, name string, description string, rule_type string, conditions string, "
                 "action string, risk_weight decimal(5,2), is_active boolean, priority int, "
                 "total_triggers int, true_positives int, false_positives int, created_by string, "
                 "updated_by string, created_at timestamp, updated_at timestamp",
    "dead_letters": "id string, original_message string, error_type string, error_message string, "
                    "`timestamp` timestamp, topic string, `partition` int, `offset` bigint",
    "saved_models": "id string, version string, kind string, weights array<double>, intercept double, "
                    "means array<double>, scales array<double>, saved_at timestamp",
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, jdbc: dict[str, str] | None = None) -> DataFrame:
    """Scan one stored table under ``tables_dir`` with its declared schema.

    With ``jdbc`` options (``driver``, ``user``, ``partitionColumn``, ...) ``tables_dir`` is the URL of a
    database that has a table of that name.
    """
    if jdbc is not None:
        stored = spark.read.format("jdbc").options(**jdbc).option("url", tables_dir).option("dbtable", name).load()
        return stored.select(*[F.col(f.name).cast(f.dataType) for f in StructType.fromDDL(SCHEMAS[name])])
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


class Tables:
    """Lazy accessors for the stored tables of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.tables_dir, name)
        raise AttributeError(name)
