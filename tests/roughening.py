"""Build dirty copies of the test tables with hot keys, many duplicates, and extra nulls and NaNs."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import NAN

# Hot-key values assigned to about a third of each table's rows, and columns that are never null.
SKEWED_VALUES = {
    "flight_reports": {"Origin": "XMK", "Tail_Number": "UNKNOWN"},
    "flight_history": {"Origin": "XMK", "Dest": "QVR", "Operating_Airline": "Z8"},
    "score_log": {"Origin": "XMK", "model_version": "v2"},
}
NON_NULL_COLUMNS = {"flight_id", "filed_at", "score_id", "model_version", "scored_at"}
OTHER_TABLES = ("flight_messages", "flight_csv_lines", "saved_features", "saved_trees")
FILES_PER_TABLE = 3


def _make_dirty_rows(
    table_name: str, table: pa.Table, rng: random.Random
) -> list[dict]:
    rows = table.to_pylist()
    nullable_fields = [
        field
        for field in table.schema
        if field.name not in NON_NULL_COLUMNS
        and (table_name != "flight_history" or field.type == pa.string())
    ]
    for row in rows:
        if rng.random() < 1 / 3:
            row.update(SKEWED_VALUES[table_name])
        for field in nullable_fields:
            if rng.random() < 0.005:
                missing_value = {pa.float64(): NAN, pa.string(): ""}.get(field.type)
                row[field.name] = rng.choice([None, missing_value])
    if table_name == "score_log":
        rows = list({row["score_id"]: row for row in rows}.values())
    else:
        # Add conflicting versions of some flights with the same filing timestamp.
        rows += [row | {"ArrDelay": 77.0} for row in rng.sample(rows, 30)]
    return rows + [rows[0]] * (len(rows) // 2)


def write_dirty_tables(source_dir: str, target_dir: Path) -> None:
    """Write dirty copies of the flight tables, each shuffled and split into several files."""
    rng = random.Random(11)
    for table_name in (*SKEWED_VALUES, *OTHER_TABLES):
        table = pq.read_table(f"{source_dir}/{table_name}.parquet")
        rows = (
            _make_dirty_rows(table_name, table, rng)
            if table_name in SKEWED_VALUES
            else table.to_pylist()
        )
        if table_name == "flight_messages":
            max_id = max(row["message_id"] for row in rows)
            rows += [
                rows[0] | {"message_id": max_id + n + 1} for n in range(len(rows) // 2)
            ]
        rng.shuffle(rows)
        table_dir = target_dir / f"{table_name}.parquet"
        table_dir.mkdir()
        for part in range(FILES_PER_TABLE):
            part_table = pa.Table.from_pylist(rows[part::FILES_PER_TABLE], table.schema)
            pq.write_table(part_table, table_dir / f"part-{part}.parquet")
