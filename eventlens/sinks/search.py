"""Search-index sink: one document per sensor line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.operators.dedup import one_per_seq

INDEX_NAME = "ws"
DOC_TYPE = "readingData"


def search_documents(lines: DataFrame, index_name: str = INDEX_NAME, doc_type: str = DOC_TYPE) -> DataFrame:
    """Documents ``doc_id, index_name, doc_type, data``, one per ``seq``.

    ``data`` renders the line as a reading record with time 1 and level 1:
    ``WaterSensor(<line>,1,1)``.  ``doc_id`` is the feed offset, so a replay
    or rerun overwrites a document instead of adding one.
    """
    return one_per_seq(lines.select("seq", "line")).select(
        F.col("seq").alias("doc_id"),
        F.lit(index_name).alias("index_name"),
        F.lit(doc_type).alias("doc_type"),
        F.concat(F.lit("WaterSensor("), F.col("line"), F.lit(",1,1)")).alias("data"),
    )


def write_documents(docs: DataFrame, client_factory: Callable[[], object], batch_size: int = 500) -> None:
    """Bulk-index documents from the executors.

    ``client_factory`` is called once per partition and must return an object
    with ``bulk(actions)``, where each action is a dict with ``_index``,
    ``_type``, ``_id`` and ``_source``.
    """

    def write_partition(rows):
        client = client_factory()
        batch = []
        for r in rows:
            batch.append(
                {"_index": r["index_name"], "_type": r["doc_type"], "_id": r["doc_id"], "_source": {"data": r["data"]}}
            )
            if len(batch) >= batch_size:
                client.bulk(batch)
                batch = []
        if batch:
            client.bulk(batch)

    docs.foreachPartition(write_partition)
