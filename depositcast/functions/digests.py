"""Row hashing, for comparing rows without shuffling their full contents."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import sha2, struct, to_json, unhex


def hash_row(columns: Sequence[str]) -> Column:
    """Return the SHA-256 digest of the columns serialized as JSON. Spark's `hash` and `xxhash64`
    skip nulls, so they cannot distinguish a null array from an empty one."""
    json_options = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    return unhex(sha2(to_json(struct(*columns), json_options), 256))
