from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame

#: Made-up words, all different.
WORDS = [f"w{i}" for i in range(5000)]


@pytest.fixture(scope="session")
def stored(spark, tmp_path_factory) -> Callable[..., DataFrame]:
    """Writes rows and reads them back, as operators that read their input twice ask for."""

    def store(rows: list, schema: str) -> DataFrame:
        path = str(tmp_path_factory.mktemp("rows") / "table")
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(path)
        return spark.read.parquet(path)

    return store
