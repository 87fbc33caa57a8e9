"""Default plant profile: the fixed values the jobs are parameterised with.

Every value here describes the inspection sheets as the plant keeps them.
Jobs take these as defaults and accept replacements as arguments.
"""

from __future__ import annotations

# Sheet names of the two logs inside an inspection workbook.
MAIN_SHEET = "Rejestr 2026"
PREASSEMBLY_SHEET = "GM C121 (Preassembly)"

# Line and machine of every pre-assembly row (the sheet belongs to one line).
PREASSEMBLY_LINE = "GM C121"

# Lines charted by the control-chart job, in the order the series picker shows them.
CHARTED_LINES = ("1", "2", "3", "8", "9", "10", "HPC UNCOOLED", "GM C121")

# Line cells the sample-accounting report drops after filling: a lone backtick.
REPORT_DROPPED_LINES = ("`",)

# Wire type that marks a new cable side within an order.
SIDE_MARKER_TYPE = "CP"

# Physical pieces taken per main-log sample.
PIECES_PER_SAMPLE = 3

# Placeholder labels for blank pre-assembly contacts (booking) and types (charts).
MISSING_CONTACT_LABEL = "BRAK_PN"
MISSING_TYPE_LABEL = "BRAK"

# Cell texts that mean "empty" after stripping.
EMPTY_TOKENS = ("", "nan", "None", "nan.0")

# X-bar/R chart constants per subgroup size n: (A2, D3, D4, d2).
CHART_CONSTANTS = {
    2: (1.880, 0.0, 3.267, 1.128),
    3: (1.023, 0.0, 2.574, 1.693),
    4: (0.729, 0.0, 2.282, 2.059),
    5: (0.577, 0.0, 2.114, 2.326),
}
MIN_CHART_N = 2
MAX_CHART_N = 5

# Capability classes by lower Cpk bound, best first.
CAPABILITY_CLASSES = (
    (1.67, "excellent"),
    (1.33, "capable"),
    (1.00, "marginal"),
)
CAPABILITY_BELOW = "incapable"

# Decimal places used for every strict comparison against a control limit.
COMPARE_DECIMALS = 9

# Display names of lines on chart titles; lines not listed keep their name.
LINE_DISPLAY_NAMES = {
    "1": "Linia 1 (Gen2)",
    "2": "Linia 2 (Gen2)",
    "3": "Linia 3 (Gen2)",
    "8": "Linia 8 (Gen2)",
    "9": "Linia 9 (Gen3)",
    "10": "Linia 10 (Gen3)",
    "HPC UNCOOLED": "HPC 365 Uncooled",
    "GM C121": "GM C121 (Preassembly)",
}

# Cable-side names of blocks 1 and 2; higher blocks are shown as "Blok n".
SIDE_NAMES = {1: "Connector", 2: "Plug"}
OTHER_SIDE_PREFIX = "Blok "

# Header probe: rows tried (0-based, first wins), the fallback row, the text a
# header must hold among its first cells, and the text that disqualifies it.
HEADER_ROWS_TRIED = (3, 2)
HEADER_FALLBACK_ROW = 2
HEADER_PROBE_CELLS = 12
HEADER_MUST_CONTAIN = "Numer zlecenia"
HEADER_MUST_NOT_CONTAIN = "Kolumna1"

# Header-name fragments that bind each field, per sheet (all fragments must occur).
COMMON_FIELD_FRAGMENTS = {
    "order_id": ("numer zlecenia",),
    "started_at": ("data i czas startu",),
    "wire_type": ("typ pojedy",),
    "contact": ("numer kontaktu",),
    "cross_section": ("przekrój",),
    "h_pull": ("zaciskania", "zrywy"),
    "h_micro": ("zaciskania", "mikrografie"),
    "h_visual": ("zaciskania", "poglądowa"),
}
MAIN_FIELD_FRAGMENTS = {
    **COMMON_FIELD_FRAGMENTS,
    "line": ("nr linii",),
    "machine": ("nazwa maszyny",),
    "lsl": ("lsl",),
    "usl": ("usl",),
}
PREASSEMBLY_FIELD_FRAGMENTS = {
    **COMMON_FIELD_FRAGMENTS,
    "lsl": ("dolna granica tolerancji",),
    "usl": ("górna gr", "tolerancji"),
}
SHEET_FIELD_FRAGMENTS = {
    MAIN_SHEET: MAIN_FIELD_FRAGMENTS,
    PREASSEMBLY_SHEET: PREASSEMBLY_FIELD_FRAGMENTS,
}

# Fields a sheet cannot be loaded without.
REQUIRED_FIELDS = {
    MAIN_SHEET: ("order_id", "started_at", "wire_type", "contact", "h_pull", "h_micro", "h_visual", "line"),
    PREASSEMBLY_SHEET: ("order_id", "started_at", "wire_type", "contact", "h_pull", "h_micro", "h_visual"),
}

# Header of the ERP booking CSV: part number, pieces, lines.
BOOKING_CSV_HEADER = ("PN", "Sztuki", "Linie")

# Shift defaults (start, end) as HH:MM.
DEFAULT_SHIFT = ("06:00", "14:00")
