"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Document = tuple[int | None, str | None]

# Column names that the operators use internally, plus one that needs quoting.
COLLIDING_COLUMN_NAMES = (
    "row key place offset count rank copy position start stop spans words token origin checksum found _salt a.b`c"
).split()

_SYLLABLES = "ba ce di fo gu ha ji ko lu ma ne pi ro su ta vé wo xü yi zo".split()


def generate_text(seed: object, num_words: int) -> str:
    """Generate random three-syllable words. Texts with different seeds are unlikely to share an n-gram."""
    rng = random.Random(str(seed))
    return " ".join("".join(rng.choices(_SYLLABLES, k=3)) for _ in range(num_words))


def edge_case_documents() -> list[Document]:
    """Return documents with unique IDs and edge-case text."""
    return [
        (1001, None),
        (1002, ""),
        (1003, " \t\r\n\x0b\x0c"),
        (1004, "One"),
        (1005, "ÀB\xa0cd  Éf\x00 İ"),
        (1006, "12 34 !? 😀"),
        (1007, "again " * 30_000),
        (-1008, generate_text("long", 120_000)),
        (2**62 + 1, generate_text("twin", 30)),
        (2**62 + 2, generate_text("twin", 30)),
    ]


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame from the rows, spread across three partitions."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(arrow_table).repartition(3)


def with_colliding_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add a column set to ``"own"`` for each name in ``COLLIDING_COLUMN_NAMES`` and ``extra_names``."""
    return df.select(
        "*",
        *(lit("own").alias(name) for name in (*COLLIDING_COLUMN_NAMES, *extra_names)),
    )


def preserves_colliding_columns(rows: list) -> bool:
    return bool(rows) and all(
        row[name] == "own" for row in rows for name in COLLIDING_COLUMN_NAMES
    )


def read_parquet_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def uses_python_workers(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|Arrow|ExistingRDD",
            df._jdf.queryExecution().executedPlan().toString(),
        )
    )


def reference_simhash(
    text: str | None, shingle_words: int = 3, by_length: bool = False
) -> int:
    """Compute the unsigned SimHash fingerprint with a naive loop over shingles and bits."""
    words = (text or "").encode().lower().split()
    bit_sums = [0] * 64
    for start in range(max(1, len(words) - shingle_words + 1) if words else 0):
        shingle = b" ".join(words[start : start + shingle_words])
        shingle_hash = xxhash.xxh64_intdigest(shingle, 42)
        weight = len(shingle) if by_length else 1
        for bit in range(64):
            bit_sums[bit] += weight if shingle_hash >> bit & 1 else -weight
    return sum(1 << bit for bit in range(64) if bit_sums[bit] > 0)


def clustered_fingerprints(
    seed: int, num_clusters: int, cluster_size: int, max_distance: int
) -> list[int]:
    """Generate distinct signed fingerprints within Hamming distance ``max_distance`` of random centres."""
    rng, fingerprints = random.Random(seed), set()
    for _ in range(num_clusters):
        centre = rng.getrandbits(64)
        for _ in range(cluster_size):
            fingerprints.add(
                centre
                ^ sum(
                    1 << bit
                    for bit in rng.sample(range(64), rng.randint(0, max_distance))
                )
            )
    return sorted(value - (value >> 63 << 64) for value in fingerprints)
