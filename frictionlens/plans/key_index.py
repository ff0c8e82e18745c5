"""Finds which of many new keys a stored table may hold, without reading all keys of the table.

Beside a table ``t`` that is stored run by run lies ``t_filters``: for each run, Bloom filters of its keys, about
four bytes a key. New keys are dealt to the filters by hash. A key that no filter knows is new for certain. For the others the filters also
name the run, and only the keys of those runs are read to settle them exactly. New keys rarely repeat old ones, so that is
little or nothing.

Filters are made when a large write first needs them, from the runs that have none yet. Each remembers the files it was made from; a run that
was added to or rewritten since gets new ones.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frictionlens.sources.joins import written

#: Filters of each run. One task holds one part of all runs: 160 MB where ten billion keys are stored.
PARTS = 256
BITS_PER_KEY = 32
#: Bits set for a key. With 32 bits a key about one new key in a million is taken for a stored one of a given run.
PROBES = 12
#: Bits of the filter of a few keys; in fewer, the probes of different keys often coincide.
SMALLEST = 2048
FILTERS = "run_id string, part int, bits binary"
MAYBE = "run_id string, hash bigint"


def _hashed(df: DataFrame, key: str, *keep: str) -> DataFrame:
    """Distinct key hashes and the part that each belongs to."""
    hashes = df.select(*keep, F.xxhash64(key).alias("hash")).distinct()
    return hashes.withColumn("part", F.pmod("hash", F.lit(PARTS)).cast("int"))


def _place(hashes: np.ndarray, probe: int, size: int) -> np.ndarray:
    """The bit that one probe of each hash looks at; the hash's halves give start and step."""
    unsigned = hashes.astype(np.uint64)
    return ((unsigned >> np.uint64(32)) + np.uint64(probe) * ((unsigned & np.uint64(0xFFFFFFFF)) | np.uint64(1))) % np.uint64(size)


def bloom_filter(hashes: np.ndarray) -> bytes:
    bits = np.zeros(max(SMALLEST, len(hashes) * BITS_PER_KEY), dtype=bool)
    for probe in range(PROBES):
        bits[_place(hashes, probe, len(bits))] = True
    return np.packbits(bits).tobytes()


def known(bits: bytes, hashes: np.ndarray) -> np.ndarray:
    """Those of ``hashes`` that the filter may hold: all that it was made from, and rarely another."""
    packed = np.frombuffer(bits, dtype=np.uint8)
    for probe in range(PROBES):
        place = _place(hashes, probe, len(packed) * 8)
        hashes = hashes[(packed[place >> np.uint64(3)] >> (np.uint64(7) - (place & np.uint64(7))).astype(np.uint8)) & 1 == 1]
    return hashes


def _filter_of(group: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"run_id": group["run_id"].iloc[:1], "part": group["part"].iloc[:1], "bits": [bloom_filter(group["hash"].to_numpy())]})


def _known_in(asked: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
    hashes = asked["hash"].to_numpy()
    found = [pd.DataFrame({"run_id": run, "hash": known(bits, hashes)}) for run, bits in zip(filters["run_id"], filters["bits"], strict=True)]
    return pd.concat(found) if found else pd.DataFrame({"run_id": pd.Series(dtype=str), "hash": pd.Series(dtype="int64")})


def up_to_date(store, name: str, key: str) -> DataFrame:
    """The filters of all runs of ``name``, after making those that are missing or out of date."""
    table, files = f"{name}_filters", store.run_files(name)
    filters = store.read(table)
    made = {} if filters is None else {r["run_id"]: r["files"] for r in filters.select("run_id", "files").distinct().collect()}
    if stale := [run for run, names in files.items() if made.get(run) != names]:
        keys = store.read(name).filter(F.col("run_id").isin(stale))
        fresh = _hashed(keys, key, "run_id").groupBy("run_id", "part").applyInPandas(_filter_of, FILTERS)
        of_run = store.spark.createDataFrame([(run, files[run]) for run in stale], "run_id string, files string")
        store.replace_runs(table, fresh.join(F.broadcast(of_run), "run_id"))
        filters = store.read(table)
    return filters.filter(F.col("run_id").isin(list(files)))


def maybe_stored(store, name: str, df: DataFrame, key: str) -> DataFrame:
    """run_id and key hash wherever a run of ``name`` may hold a key of ``df``."""
    filters = up_to_date(store, name, key).select("run_id", "part", "bits")
    return written(_hashed(df, key).groupBy("part").cogroup(filters.groupBy("part")).applyInPandas(_known_in, MAYBE), "maybe-stored")


def not_stored(store, name: str, df: DataFrame, key: str) -> DataFrame:
    """The rows of ``df`` whose ``key`` the stored table ``name`` does not hold. Rows without a key are kept."""
    maybe = maybe_stored(store, name, df, key)
    runs = [r["run_id"] for r in maybe.select("run_id").distinct().collect()]
    if not runs:
        return df
    stored = store.read(name).filter(F.col("run_id").isin(runs)).select(key)
    seen = stored.join(maybe.select("hash"), F.xxhash64(key) == F.col("hash"), "left_semi")
    return df.join(seen, key, "left_anti")
