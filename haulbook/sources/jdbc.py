"""Export of the published tables to a relational database over JDBC.

Parents are written before children (``loads``, then ``fuel_stops``, then
``expenses``) so that foreign keys can hold at every step. The tables, keys
and references are expected to exist, created from ``TABLE_DDL`` (or the
database's own migration); the writer truncates and refills them, so column
types and constraints stay those of the database. Each table is one Spark
write, so the export is not atomic across the three tables: a failed export is
repaired by running it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

# Table definitions with keys and references, in PostgreSQL syntax.
TABLE_DDL = """
CREATE TABLE IF NOT EXISTS loads (
    load_id BIGINT PRIMARY KEY,
    load_date DATE NOT NULL,
    pickup_location VARCHAR(255),
    dropoff_location VARCHAR(255),
    total_miles INTEGER NOT NULL CHECK (total_miles > 0),
    revenue DECIMAL(10, 2) NOT NULL,
    is_drop_and_hook BOOLEAN DEFAULT false,
    wait_time_hours DECIMAL(4, 2) DEFAULT 0,
    notes TEXT
);
CREATE TABLE IF NOT EXISTS fuel_stops (
    fuel_id BIGINT PRIMARY KEY,
    load_id BIGINT NOT NULL REFERENCES loads(load_id),
    stop_date DATE NOT NULL,
    gallons DECIMAL(6, 3) NOT NULL CHECK (gallons > 0),
    total_cost DECIMAL(10, 2) NOT NULL CHECK (total_cost > 0),
    location VARCHAR(255),
    notes TEXT
);
CREATE TABLE IF NOT EXISTS expenses (
    expense_id BIGINT PRIMARY KEY,
    load_id BIGINT NOT NULL REFERENCES loads(load_id),
    expense_date DATE NOT NULL,
    category VARCHAR(100) NOT NULL,
    amount DECIMAL(10, 2) NOT NULL CHECK (amount >= 0),
    description TEXT,
    notes TEXT
);
"""

PARENT_FIRST = ("loads", "fuel_stops", "expenses")


def export_tables(tables: dict[str, DataFrame], url: str, properties: dict[str, str], batch_size: int = 10_000) -> None:
    """Refill the database tables from the published DataFrames, parents first.

    Children are emptied before their parents are refilled, so references
    never point at a missing load. ``properties`` carries the driver class and
    credentials.
    """
    for name in reversed(PARENT_FIRST):
        tables[name].limit(0).write.mode("overwrite").option("truncate", "true").option("cascadeTruncate", "true").jdbc(url, name, properties=properties)
    for name in PARENT_FIRST:
        (
            tables[name]
            .write.mode("append")
            .option("batchsize", str(batch_size))
            .option("isolationLevel", "READ_COMMITTED")
            .jdbc(url, name, properties=properties)
        )
