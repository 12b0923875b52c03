"""Stream manual descriptor corrections into the API catalogue."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lipomix.catalogue.enrichment import with_backup_values
from lipomix.schemas import API_BACKUP_SHEET_SCHEMA
from lipomix.sources.stored import StoredTable
from lipomix.streaming.feeds import Feed


def follow_corrections(feed: Feed, catalogue: StoredTable) -> StreamingQuery:
    """Upsert corrections into the API catalogue. Older corrections never overwrite newer ones."""

    def get_updated_rows(batch: DataFrame) -> DataFrame:
        return (
            with_backup_values(catalogue.read(), batch)
            .filter("updated")
            .drop("updated")
        )

    corrections = feed.read(catalogue.spark, API_BACKUP_SHEET_SCHEMA)
    return feed.upsert_into(catalogue, corrections, "row_id", get_updated_rows)
