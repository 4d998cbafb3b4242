"""Write input files for streaming file sources."""

from pathlib import Path

import pyarrow.parquet as pq

from reachbook.schemas import TABLES
from tests.awkward import make_arrow_table


def append_table_file(data_dir: Path, table_name: str, rows: list[tuple]) -> None:
    """Atomically append a Parquet file to a table so streams never read a partial file."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    pq.write_table(make_arrow_table(TABLES[table_name], rows), table_dir / "_incoming")
    (table_dir / "_incoming").rename(table_dir / f"part-{part_number}.parquet")
