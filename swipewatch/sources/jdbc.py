"""JDBC export of the star schema to a relational database, for reporting tools that cannot read Parquet."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from swipewatch.sources.warehouse import PREDICTIONS, STAR_TABLES


def append_to_database(
    tables: Mapping[str, DataFrame],
    url: str,
    properties: Mapping[str, str] | None = None,
    batch_size: int = 1_000,
    max_connections: int = 16,
) -> None:
    """Append warehouse `tables` to the database tables of the same names, in foreign-key order.

    `properties` holds credentials and other JDBC options. At most `max_connections` tasks write
    concurrently, so that a large cluster cannot overload the database.
    """
    load_order = (*STAR_TABLES, PREDICTIONS)
    unknown_tables = sorted(set(tables) - set(load_order))
    if unknown_tables:
        raise ValueError(f"not warehouse tables: {', '.join(unknown_tables)}")
    options = {
        "batchsize": str(batch_size),
        "numPartitions": str(max_connections),
        **(properties or {}),
    }
    for name in sorted(tables, key=load_order.index):
        tables[name].write.jdbc(url, name, mode="append", properties=options)
