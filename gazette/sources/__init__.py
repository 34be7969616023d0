"""Readers and writers for the service's tables."""

from gazette.sources.tables import (
    read_table, read_accounts, read_articles, read_reactions, read_raw_requests,
    read_id_counters, high_water_mark, ServiceTables, load_tables,
)
from gazette.sources.sinks import write_table, write_high_water, export_json
