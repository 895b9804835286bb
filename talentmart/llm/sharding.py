"""Place rows in shards through a permutation-filled lookup table.

Every shard has an order of preference over the slots of a prime-sized table, a permutation
given by an offset and a skip that hash its name. Shards take turns claiming the next free
slot they prefer, so their shares differ by one slot at most, and adding or removing a shard
moves little more than its own share of rows. A row's key names a slot, and the broadcast
table names the shard: placing takes the same time whatever the number of shards.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLE_SIZE = 65_537


def lookup_table(shards: list[str], size: int = TABLE_SIZE) -> list[int]:
    """The number of the shard that owns each slot. ``size`` must be prime and far larger
    than the number of shards."""
    if not 0 < len(shards) < size or len(set(shards)) < len(shards):
        raise ValueError(f"need 1 to {size - 1} shards with different names")
    at = [zlib.crc32(f"offset {name}".encode()) % size for name in shards]
    skip = [zlib.crc32(f"skip {name}".encode()) % (size - 1) + 1 for name in shards]
    owner, free = [-1] * size, size
    while free:
        for shard in range(min(len(shards), free)):
            while owner[at[shard]] >= 0:
                at[shard] = (at[shard] + skip[shard]) % size
            owner[at[shard]] = shard
            free -= 1
    return owner


def assign_shards(rows: DataFrame, shards: list[str], key: str = "doc_id",
                  size: int = TABLE_SIZE) -> DataFrame:
    """All columns of the rows, with the ``slot`` of their key and the ``shard`` that owns it.

    Equal keys share a shard, and so do all NULL keys. Columns named ``slot`` or ``shard``
    are replaced. Repeated rows are kept, and an empty table gives no rows. The table that
    is broadcast has ``size`` rows whatever the data.
    """
    owners = ",".join(map(str, lookup_table(shards, size)))
    names = F.array(*[F.lit(name) for name in shards])
    table = (rows.sparkSession.range(1)
             .select(F.posexplode(F.split(F.lit(owners), ",")).alias("slot", "_owner"))
             .select("slot", F.element_at(names, F.col("_owner").cast("int") + 1).alias("shard")))
    placed = rows.drop("slot", "shard").withColumn(
        "slot", F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(size)).cast("int"))
    return placed.join(F.broadcast(table), "slot").select(*placed.columns, "shard")
