"""Shared helpers for corpus operators: input readers, word splitting and scratch space."""

import os
import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.components import connected_components
from starloom.operators.joins import skew_aware_join
from starloom.runtime import ScratchSpace, session_settings, repartition_if_small

# In Java regexes, whitespace is exactly the space character and U+0009 to U+000D.
WORD = r"\S++"
FOLDS = 5
HELD_OUT_FOLD = 0

_WORKSPACE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning a single small file across all cores."""
    return repartition_if_small(read_table(spark, data_dir, "documents"), "doc_id")


def tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` from rows with a non-null id."""
    return docs.select(F.col("doc_id").cast("long"), "text").filter(
        F.col("doc_id").isNotNull()
    )


def deduplicate_texts_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate the output of ``select_texts_with_id``, keeping the minimum text per id."""
    # Duplicate ids are rare, so aggregating before the shuffle would only sort the texts twice.
    repartitioned_df = select_texts_with_id(docs).repartition("doc_id")
    return repartitioned_df.groupBy("doc_id").agg(F.min("text").alias("text"))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace; null text gives an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), 0)


def assign_fold(doc_id: Column) -> Column:
    """Assign a document to a fold deterministically by hashing its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % FOLDS


def null_safe_isin(column: Column, values: list[str | None]) -> Column:
    """Test membership like ``isin``, but match nulls against ``None`` in ``values``."""
    non_null_values = [value for value in values if value is not None]
    return F.when(column.isNull(), None in values).otherwise(
        column.isin(non_null_values)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if a lambda references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def classes_of(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` with the minimum node of its connected component as ``class_id``.

    Only nodes connected to another node by an ``(a, b)`` edge are returned.
    """
    components_df = connected_components(edges_df)
    class_ids_df = components_df.groupBy("component").agg(
        F.min("node").alias("class_id")
    )
    return skew_aware_join(components_df, class_ids_df, ["component"]).select(
        "node", "class_id"
    )


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size to the executors, along with its class definition."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


class _PickleByValue:
    """Wrapper that serializes with cloudpickle and unpickles as the wrapped object.

    A plain broadcast would pickle the object's class only by reference.
    """

    def __init__(self, model: object) -> None:
        self._model = model

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._model),)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[ScratchSpace]:
    """Provide scratch space for a job with several corpus-sized steps.

    Each step's shuffle files are cleaned up once its result is written, so the job needs disk for
    its largest step rather than for all steps combined. Small Arrow batches limit off-heap memory.
    """
    with session_settings(spark, _WORKSPACE_SETTINGS), ScratchSpace() as scratch:
        yield scratch
