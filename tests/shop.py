"""Synthetic shop data with one example of each edge case, small enough to verify by hand."""

from __future__ import annotations

from pathlib import Path

from orderloom import schemas

_CSV_ROWS = {
    schemas.ORDERS: """
o1,c1,delivered,2018-01-10 18:00:00,,,2018-01-20 17:00:00,2018-01-20 00:00:00
o2,c2,delivered,2018-01-15 08:00:00,,,2018-01-26 08:00:00,2018-01-25 00:00:00
o3,c3,delivered,2018-01-31 23:59:59,,,2018-02-04 23:00:00,2018-02-05 00:00:00
o4,c9,canceled,2018-03-01 00:00:00,,,,2018-03-10 00:00:00
o5,c3,created,not-a-date,,,,
""",
    schemas.CUSTOMERS: """
c1,u1,01037,alpha,AA
c2,u1,01037,alpha,AA
c3,u2,abc,beta,BB
""",
    schemas.PAYMENTS: """
o1,1,card,2,100.00
o1,2,voucher,1,20.50
o2,1,card,1,50.25
o4,1,card,1,10.00
o5,1,card,1,999.00
""",
    schemas.ITEMS: """
o1,1,p1,s1,,50.00,10.25
o1,2,p1,s1,,50.00,10.25
o2,1,p2,s2,,40.00,10.25
o3,1,p3,s2,,30.00,
o4,1,p1,s1,,8.00,2.00
""",
    schemas.PRODUCTS: """
p1,livros
p2,sem_traducao
p3,
""",
    schemas.TRANSLATION: """
livros,books
""",
    schemas.SELLERS: """
s1,2000,alpha,AA
s2,3000,beta,BB
""",
    schemas.REVIEWS: """
r1,o1,5,,"good, ""fast""
second line",,
r1,o2,x,,NA,,
""",
    schemas.GEOLOCATION: """
01037,-23.0,-46.0,alpha,AA
01037,-24.0,-47.0,alpha,AA
01037,-25.0,-48.0,Alpha,AA
01037,-26.0,-49.0,,AA
""",
}

# One item references an unknown product and the other an unknown order.
_ORPHAN_ITEM_ROWS = "o3,2,p9,s2,,70.00,0.25\no9,1,p1,s1,,5.00,1.00\n"


def export_path(folder: Path | str, table: schemas.Input) -> Path:
    return Path(folder) / f"shop_{table.keyword}.csv"


def write_shop(folder: Path, orphans: bool = True) -> str:
    folder.mkdir(exist_ok=True)
    for table, rows in _CSV_ROWS.items():
        orphan_rows = _ORPHAN_ITEM_ROWS if orphans and table == schemas.ITEMS else ""
        export_path(folder, table).write_text(
            ",".join(table.columns) + rows + orphan_rows
        )
    return str(folder)


def get_parquet_mtimes(folder: Path | str) -> dict[str, int]:
    """Return the modification time of each Parquet file under a folder, to detect rewrites."""
    part_files = Path(str(folder).removeprefix("file:")).rglob("part-*.parquet")
    return {str(path): path.stat().st_mtime_ns for path in part_files}
