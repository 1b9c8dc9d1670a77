"""Versions of the ledger that share the months they have in common."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinlens.functions.dates import month_of
from coinlens.operators.ledger import delete_transactions
from coinlens.sources.changes import ChangeRun
from coinlens.sources.tables import SCHEMAS

_NO_DATE = "none"
MANIFEST = "month string, path string"
#: Tasks that write the rows of one month.
FILES_PER_MONTH = 16


def _month() -> Column:
    return F.coalesce(month_of(F.col("date")), F.lit(_NO_DATE))


@dataclass(frozen=True)
class MonthlyLedger:
    """A ledger table at ``base`` of which some months were ``replaced``, each by the
    table at a path.  All other months are read from where they are."""

    spark: SparkSession
    base: str
    replaced: dict[str, str] = field(default_factory=dict)

    def rows(self, months: list[str] | None = None) -> DataFrame:
        """All rows, or those of some months (``YYYY-MM``)."""
        reader = self.spark.read.schema(SCHEMAS["ledger"])
        paths = [path for month, path in self.replaced.items() if months is None or month in months]
        found = reader.parquet(self.base)
        if months is not None:
            found = found.filter(_month().isin([m for m in months if m not in self.replaced]))
        elif self.replaced:
            found = found.filter(~_month().isin(list(self.replaced)))
        return found.unionByName(reader.parquet(*paths)) if paths else found

    def without(self, requests: DataFrame, run: ChangeRun) -> MonthlyLedger:
        """The version without the rows that ``requests`` name by both ``id`` and
        ``user_id``.  Only months that hold such rows are written."""
        keys = requests.select("id", "user_id").distinct()
        hit = self.rows().join(keys, ["id", "user_id"], "left_semi").select(_month().alias("month")).distinct()
        months = sorted(r["month"] for r in hit.collect())  # as many as the ledger has months
        if not months:
            return self
        left = delete_transactions(self.rows(months), keys).withColumn("month", _month())
        path = f"{run.path}/ledger_months"
        left.repartition("month", F.pmod("id", F.lit(FILES_PER_MONTH))).write.partitionBy("month").parquet(path)
        kept = {r["month"] for r in self.spark.read.schema("month string").parquet(path).distinct().collect()}
        empty = f"{run.path}/empty_month"
        self.spark.createDataFrame([], SCHEMAS["ledger"]).write.parquet(empty)
        new = {month: f"{path}/month={month}" if month in kept else empty for month in months}
        return MonthlyLedger(self.spark, self.base, self.replaced | new)

    def save(self, run: ChangeRun) -> str:
        """Writes which months are replaced; returns where."""
        run.write("manifest", self.spark.createDataFrame([("", self.base), *self.replaced.items()], MANIFEST))
        return f"{run.path}/manifest"

    @staticmethod
    def load(spark: SparkSession, manifest: str) -> MonthlyLedger:
        paths = {r["month"]: r["path"] for r in spark.read.schema(MANIFEST).parquet(manifest).collect()}
        return MonthlyLedger(spark, paths.pop(""), paths)
