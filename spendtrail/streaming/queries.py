"""Queries that run the streaming jobs by replaying a directory of shop tables in ingestion order."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from spendtrail.session import CONCURRENT_WRITER_SETTINGS, session_settings
from spendtrail.sources.shop import RUN_DATE, order_lines, read_shop_table
from spendtrail.workspace import (
    create_scratch_folder,
    get_checkpoint_dir,
    make_unique_name,
)

# Concurrent jobs keep cores busy while one plans, commits or waits on a straggler, but each adds broadcast memory.
_MAX_CONCURRENT_JOBS = 3
