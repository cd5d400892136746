"""Order-preserving keys and codes for numeric columns, on Apache Spark."""

import sys

from pyspark import cloudpickle

from ladderkey.errors import LadderKeyError
from ladderkey.functions.numbers import finite_numbers, with_number
from ladderkey.jobs.csv_keys import (
    build_key_file,
    encode_csv,
    ingest_csv,
    restore_csv,
    resume_key_file,
)
from ladderkey.jobs.protect import (
    build_monotone_key,
    decode_table,
    encode_columns,
    encode_table,
    read_key,
)
from ladderkey.jobs.sorted_store import SortedStore
from ladderkey.operators.codec import Key
from ladderkey.operators.key_ring import KeyRing
from ladderkey.session import open_session

__all__ = [
    "Key",
    "KeyRing",
    "LadderKeyError",
    "SortedStore",
    "build_key_file",
    "build_monotone_key",
    "decode_table",
    "encode_columns",
    "encode_csv",
    "encode_table",
    "finite_numbers",
    "ingest_csv",
    "open_session",
    "read_key",
    "restore_csv",
    "resume_key_file",
    "with_number",
]

# Serialize task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
