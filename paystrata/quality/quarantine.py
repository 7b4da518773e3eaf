"""Validation of landed CSV lines against an entity's declared schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystrata.entities import LINEAGE_FIELDS, Entity
from paystrata.functions.parsing import (
    field_at,
    field_count,
    is_blank,
    is_unreadable,
    parse,
    split_fields,
)
from paystrata.operators.joins import lookup_join
from paystrata.session import run_concurrently
from paystrata.sources.warehouse import BRONZE, Warehouse


def split_lines(lines_df: DataFrame, entity: Entity) -> tuple[DataFrame, DataFrame]:
    """Split CSV lines into accepted typed rows and rejected lines, skipping each file's header and blank lines.

    A rejected line gets the first `reason` that applies: `field_count`, then `bad_<column>` for an unparseable value.
    """
    headers_df = lines_df.groupBy("source_file").agg(F.min("line_no").alias("line_no"))
    reason = F.coalesce(
        F.when(field_count(F.col("line_text")) != len(entity.fields), "field_count"),
        *[
            F.when(is_unreadable(F.col(name), data_type), f"bad_{name}")
            for name, data_type in entity.fields.items()
            if data_type != "string"
        ],
    )
    # Passing the fields through a generator (explode) keeps Spark from reparsing the line for each field reference.
    validated_df = (
        lookup_join(lines_df, headers_df, ["source_file", "line_no"], "left_anti")
        .filter(~is_blank(F.col("line_text")))
        .select(
            "*", F.explode(F.array(split_fields(F.col("line_text")))).alias("fields")
        )
        .withColumns(
            {
                name: field_at(F.col("fields"), index)
                for index, name in enumerate(entity.fields)
            }
        )
        .withColumn("reason", reason)
    )
    typed_columns = [
        parse(F.col(name), data_type).alias(name)
        for name, data_type in entity.fields.items()
    ]
    accepted_df = validated_df.filter("reason IS NULL").select(
        *typed_columns, *LINEAGE_FIELDS, "line_no"
    )
    rejected_df = validated_df.filter("reason IS NOT NULL").select(
        "source_file", "line_no", "line_text", "reason"
    )
    return accepted_df, rejected_df


def quarantine_lines(
    warehouse: Warehouse, lines_df: DataFrame, entity: Entity
) -> DataFrame:
    """Write the bronze tables `<entity>_accepted` and `<entity>_quarantine`, and return the latter."""
    accepted_df, rejected_df = split_lines(lines_df, entity)
    _, quarantined_df = run_concurrently(
        warehouse.spark,
        lambda: warehouse.publish(BRONZE, f"{entity.name}_accepted", accepted_df),
        lambda: warehouse.publish(BRONZE, f"{entity.name}_quarantine", rejected_df),
    )
    return quarantined_df
