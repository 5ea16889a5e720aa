"""Erasing the personal data of customers who ask for it.

The stored table is written anew without the values and takes the old one's place;
the old copy is deleted.  A run that is stopped can simply be started again: if it
left no table, the copy that it had moved aside comes back first.

Copies left by runs that were stopped at another point may still hold the values.
This library deletes nothing that another run has made, so ``erase_customers``
names them and fails until they have been removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caixa.plans.quality import customer_identity_groups
from caixa.sources.publish import leftover_copies, publish, restore

PERSONAL_COLUMNS = ("nome_completo", "cpf", "email", "endereco", "data_nascimento")


def without_personal_data(customers: DataFrame, requests: DataFrame) -> DataFrame:
    """``customers`` with null personal data in every record of the people in ``requests``.

    A person's records are those that ``customer_identity_groups`` links.  Other
    columns and rows stay as they are, repeated rows included.
    """
    groups = customer_identity_groups(customers).select("cod_cliente", "grupo")
    asked = groups.join(requests.select("cod_cliente").distinct(), "cod_cliente", "left_semi").select("grupo").distinct()
    covered = groups.join(asked, "grupo", "left_semi").select("cod_cliente", F.lit(True).alias("_apagar"))
    marked = customers.join(covered, "cod_cliente", "left")
    return marked.select(*[F.when(F.col("_apagar").isNull(), F.col(c)).alias(c) if c in PERSONAL_COLUMNS else F.col(c)
                           for c in customers.columns])


def erase_customers(spark: SparkSession, table: str, requests: DataFrame) -> DataFrame:
    """Erase the data of everyone in ``requests`` (``cod_cliente``) from the stored table, and return it."""
    restore(spark, table)
    publish(spark, without_personal_data(spark.read.parquet(table), requests), table)
    if copies := leftover_copies(spark, table):
        raise RuntimeError(f"the table is clean, but stopped runs have left copies that may hold erased values; "
                           f"remove them: {', '.join(copies)}")
    return spark.read.parquet(table)
