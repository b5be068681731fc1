"""Table layouts for each layer, and their default locations under a shared root."""

from dataclasses import dataclass, fields
from typing import Self

from panhouse import schemas
from panhouse.schemas import DATE, extend_schema
from panhouse.sources import files
from panhouse.sources.tables import TableLayout

RAW = TableLayout("raw", extend_schema(schemas.RAW, data=DATE), ["data"], ["id"])
FRAME_QUARANTINE = TableLayout(
    "frame quarantine",
    extend_schema(schemas.FRAME_REJECTS, data=DATE),
    ["data"],
    ["id"],
)
CURATED = TableLayout("curated", schemas.CURATED, ["data"], ["id_raw"])
SHIFT_KPIS = TableLayout(
    "shift KPI", schemas.SHIFT_KPIS, ["data"], ["turno", "fluxo", "cozedor"]
)

BRONZE = TableLayout("bronze", schemas.BRONZE, ["file_date"], ["object_key", "line_no"])
SILVER = TableLayout(
    "silver",
    extend_schema(schemas.SILVER, file_date=DATE),
    ["cozedor", "file_date"],
    ["source_file"],
)
LINE_QUARANTINE = TableLayout(
    "line quarantine",
    extend_schema(schemas.SILVER_REJECTS, file_date=DATE),
    ["file_date"],
    ["object_key", "line_no"],
)
# The last partition column lets a run find and overwrite one file date without scanning the others.
GOLD = TableLayout(
    "gold", schemas.GOLD, ["ano", "mes", "dia", "file_date"], ["source_file", "cozedor"]
)


@dataclass(frozen=True)
class Locations:
    """Paths of the frame landing zone and of each layer. They may be on different file systems."""

    frames: str
    raw: str
    raw_archive: str
    frame_quarantine: str
    curated: str
    shift_kpis: str
    audit: str
    export: str
    bronze: str
    silver: str
    line_quarantine: str
    gold: str

    @classmethod
    def under(cls, root: str) -> Self:
        """Build locations with one subdirectory per layer directly under `root`."""
        return cls(
            **{field.name: files.join(root, field.name) for field in fields(cls)}
        )
