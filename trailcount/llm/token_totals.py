"""Token totals by source, language and tokenizer version, kept current by signed changes.

A change says how many tokens a document had and has now: an insert had none, a delete has none, a revision
has both. Each batch of changes is summed up before it is stored, as one small table of signed differences;
the totals are the sum of all batches, so documents are never counted again.

A batch is named by the caller and counts once it is complete. Committing it again, after a crash or
by a repeated call, changes nothing; an incomplete one is written anew.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailcount.llm.byte_pairs import BytePairs
from trailcount.llm.tables import utf8_texts
from trailcount.sinks import path_exists

KEYS = ["source", "lang", "tokenizer"]


def count_tokens(docs: DataFrame, tokenizer_dir: str, texts: list[str]) -> DataFrame:
    """(row, tokens): each row without its ``texts`` columns, and the number of tokens of each of them.

    A null text has a null count.
    """
    rest = [c for c in docs.columns if c not in texts]
    rows = docs.select(F.struct(*rest).alias("row"), *(F.col(c).cast("string").alias(f"t{i}")
                                                       for i, c in enumerate(texts)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = BytePairs.load(tokenizer_dir)
        for batch in batches:
            columns = [batch.column(f"t{i}") for i in range(len(texts))]
            counts = [[len(tokenizer.encode(t.decode())) if known else None
                       for t, known in zip(utf8_texts(c), c.is_valid().to_pylist(), strict=True)] for c in columns]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(list(zip(*counts, strict=True)), pa.list_(pa.int64()))],
                names=["row", "tokens"])

    return rows.mapInArrow(count, f"row {rows.schema['row'].dataType.simpleString()}, tokens array<long>")


@dataclass(frozen=True)
class TokenTotals:
    """Totals stored in a folder that the whole cluster shares, one sub-folder for each batch."""

    spark: SparkSession
    folder: str

    def commit(self, batch: str, changes: DataFrame) -> bool:
        """Add a batch of changes; False if it was complete already.

        ``changes`` has the columns of ``KEYS`` and ``tokens_before`` and ``tokens_after``, null where the document did
        not exist before or does not exist now. A missing source or language is a value of its own.
        Repeated rows are separate changes.
        """
        if not re.fullmatch(r"[\w-]+", batch):
            raise ValueError("a batch name has letters, digits, - and _ only")
        path = f"{self.folder}/batch={batch}"
        if path_exists(self.spark, f"{path}/_SUCCESS"):
            return False
        before, after = F.col("tokens_before"), F.col("tokens_after")
        changes.groupBy(*KEYS).agg(
            F.sum(after.isNotNull().cast("long") - before.isNotNull().cast("long")).alias("documents"),
            F.sum(F.coalesce(after, F.lit(0)) - F.coalesce(before, F.lit(0))).cast("long").alias("tokens"),
        ).write.mode("overwrite").parquet(path)
        return True

    def totals(self, batches: list[str]) -> DataFrame:
        """Documents and tokens by source, language and tokenizer over the complete ones of ``batches``.

        Keys whose documents are all gone are left out.
        """
        complete = [p for p in (f"{self.folder}/batch={b}" for b in dict.fromkeys(batches))
                    if path_exists(self.spark, f"{p}/_SUCCESS")]
        schema = ", ".join(f"{k} string" for k in KEYS) + ", documents long, tokens long"
        stored = (self.spark.read.schema(schema).parquet(*complete) if complete
                  else self.spark.createDataFrame([], schema))
        return stored.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where(
            (F.col("documents") != 0) | (F.col("tokens") != 0))
