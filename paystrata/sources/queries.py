"""Queries that export raw tables to CSV and read the files back for validation."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystrata.entities import CUSTOMERS, SNAPSHOT_ENTITIES, TRANSACTIONS
from paystrata.functions.money import total
from paystrata.scratch import create_scratch_dir
from paystrata.session import run_concurrently
from paystrata.sources.raw import RawTables
