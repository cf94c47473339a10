"""Small tables built in tests, with the schemas of the landed sources."""

from __future__ import annotations

import datetime as dt

CELLS = "workbook string, sheet_row bigint, sheet_col int, header string, cell string"
WORKBOOKS = "workbook string, content string, station_code string, ids_workbook string, landed_at timestamp_ntz"
SAMPLE_IDS = "ids_workbook string, id_row int, date_cell string, sample_id string, net string, fixative string"
STATIONS = (
    "station_code string, locality string, country string, state_province string, water_body string, "
    "decimal_latitude double, decimal_longitude double, minimum_depth_m double, maximum_depth_m double, "
    "sampling_protocol string, sample_size_value double, sample_size_unit string"
)
REGISTER = (
    "taxon_id bigint, scientific_name string, authorship string, scientific_name_id string, "
    "taxon_rank string, taxonomic_status string, accepted_taxon_id bigint, accepted_name_usage string, "
    "kingdom string, phylum string, class_name string, order_name string, family string, genus string, "
    "specific_epithet string"
)
VOCABULARY = "term_kind string, local_term string, preferred_term string, term_uri string"
PAGES = (
    "page_id bigint, asset_id string, start_offset bigint, page_limit int, requested_at timestamp_ntz, "
    "http_status int, content_type string, body string"
)

DESCRIPTOR_HEADERS = [
    "Phylum o Subphylum", "Class", "Order", "Family", "Genus (Subgenus)",
    "TAXA", "Group", "Size class", "Stage", "Notes",
]


def date_matrix_cells(workbook: str, dates: list[str], rows: list[tuple]) -> list[tuple]:
    """Cells of a date-keyed workbook; each row is (taxa, stage, values...)."""
    out = []
    for r, (taxa, stage, *values) in enumerate(rows, start=1):
        desc = [None] * 10
        desc[5], desc[8] = taxa, stage
        for c, v in enumerate(desc, start=1):
            out.append((workbook, r, c, DESCRIPTOR_HEADERS[c - 1], v))
        for c, (header, v) in enumerate(zip(dates, values), start=11):
            out.append((workbook, r, c, header, v))
    return out


def sample_matrix_cells(workbook: str, ids: list[str], rows: list[tuple]) -> list[tuple]:
    """Cells of a sample-keyed workbook; each row is (taxa, stage, values...)."""
    out = []
    for r, (taxa, stage, *values) in enumerate(rows, start=1):
        out.append((workbook, r, 1, "TAXA", taxa))
        out.append((workbook, r, 2, "Stage", stage))
        for c, (header, v) in enumerate(zip(ids, values), start=3):
            out.append((workbook, r, c, header, v))
    return out


LANDED = dt.datetime(2020, 1, 1)


def station(code: str, lat, lon) -> tuple:
    return (code, "Gulf station", "Italy", "Campania", "Tyrrhenian Sea", lat, lon, 0.0, 50.0,
            "Vertical tow 0-50m", 1.0, "sample")
