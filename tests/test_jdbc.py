from marketlens.sources import jdbc
from marketlens.sources.tables import read_table

from .helpers import canon

# Embedded Derby runs inside this process: no server and no port.
DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_publish_round_trip(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    url = f"jdbc:derby:{scratch}/dashboards;create=true"
    tables = {name: read_table(spark, folder, name) for name in ("markets", "tags")}
    jdbc.publish_tables(tables, url, DERBY, num_partitions=2)
    counts = {r.table_name: r.rows for r in jdbc.published_counts(spark, url, list(tables), DERBY).collect()}
    assert counts == {n: df.count() for n, df in tables.items()}
    back = spark.read.jdbc(url, "tags", properties=DERBY).select(*tables["tags"].columns)
    assert canon(back.collect()) == canon(tables["tags"].collect())
    # Publishing again replaces the tables instead of appending.
    jdbc.publish_tables(tables, url, DERBY, num_partitions=2)
    again = {r.table_name: r.rows for r in jdbc.published_counts(spark, url, list(tables), DERBY).collect()}
    assert again == counts
