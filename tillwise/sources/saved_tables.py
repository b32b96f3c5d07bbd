"""Sets of tables that are saved together and become visible together.

A set lives in one folder with two places for its tables. A run writes all tables into the place that is not in use
and then adds one row to the folder's log, which names that place. Until that row is there, readers keep getting
the tables of the run before, so a run that stops half way harms nothing, and the next one writes over what it left.
Only one run at a time may save into a folder.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_PLACES = ("a", "b")


def _current(spark: SparkSession, folder: str) -> tuple[int, str | None, list[str]]:
    """Number, place and table names of the last complete run; 0 and None if there is none."""
    try:
        log = spark.read.schema("run long, place string, tables array<string>").parquet(f"{folder}/log")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0, None, []
    last = log.agg(F.max(F.struct("run", "place", "tables"))).first()[0]
    return (last["run"], last["place"], list(last["tables"])) if last else (0, None, [])


def save_tables(spark: SparkSession, folder: str, tables: dict[str, DataFrame]) -> None:
    """Saves a set of tables, which replaces the one saved before as a whole.

    A table may read the set saved before: that stays in place until the next run.
    """
    run, place, _ = _current(spark, folder)
    free = _PLACES[place == _PLACES[0]]
    for name, frame in tables.items():
        frame.write.mode("overwrite").parquet(f"{folder}/{free}/{name}")
    spark.createDataFrame([(run + 1, free, list(tables))], "run long, place string, tables array<string>").coalesce(1).write.mode(
        "append").parquet(f"{folder}/log")


def saved_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the tables in the set saved last, in the order of saving; none if nothing was saved."""
    return _current(spark, folder)[2]


def saved_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the set saved last."""
    _, place, names = _current(spark, folder)
    if name not in names:
        raise FileNotFoundError(f"{folder} holds no saved table {name!r}")
    return spark.read.parquet(f"{folder}/{place}/{name}")
