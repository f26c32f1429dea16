"""Fixed vocabularies, patterns, codes and cut-offs of the sample-tracking rules."""

from __future__ import annotations

# Report columns: header name -> column name (the seven core columns).
CORE_COLUMNS = {
    "Root Sample ID": "root_sample_id",
    "Viral Prep ID": "viral_prep_id",
    "RNA ID": "rna_id",
    "RNA-PCR ID": "rna_pcr_id",
    "Result": "result",
    "Date Tested": "date_tested",
    "Lab ID": "lab_id",
}
ROOT_SAMPLE_HEADER = "Root Sample ID"
ROOT_SAMPLE_ALIAS = "Root Sample"
RESULT_HEADER = "Result"
DATE_HEADER = "Date Tested"
LAB_HEADER = "Lab ID"
RNA_HEADER = "RNA ID"

# Headers a file must carry; Lab ID only when lab ids are not added from the centre.
REQUIRED_HEADERS = ["Root Sample ID", "RNA ID", "Result", "Date Tested"]

# Extra report columns that are dropped without an issue.
IGNORED_HEADERS = ["testKit", "PickResult"]

# Channel header: CH, channel number, '-' or '_', then the field word; spaces allowed between parts, any case.
CHANNEL_HEADER_PATTERN = "(?i)^CH *{n} *[-_] *{word}$"
CHANNEL_WORDS = ("target", "result", "cq")
CHANNELS = (1, 2, 3, 4)

# Allowed values, compared exactly.
RESULTS = ["Positive", "Negative", "limit of detection", "Void"]
CHANNEL_TARGETS = ["E-Gene", "IEC", "MS2", "N gene", "ORF1ab", "RNaseP", "S gene"]
CHANNEL_RESULTS = ["Inconclusive", "Negative", "Positive", "Void"]

# A Cq value: optional sign, digits with optional fraction (or a fraction alone), optional exponent.
CQ_NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
CQ_SPECIAL_PATTERN = r"(?i)^[+-]?(nan|infinity)$"
CQ_MIN = 0
CQ_MAX = 100

# Date embedded at the end of a report file name: _yyMMdd_HHmm.csv
FILE_NAME_DATE_PATTERN = r"_(\d{6}_\d{4})\.csv$"

# Filtered-positive rule versions: control root-id prefixes and whether the Cq test applies.
CQ_LIMIT = 30
RULE_VERSIONS = {
    "v0": {"prefixes": [], "cq_test": False},
    "v1": {"prefixes": ["CBIQA_"], "cq_test": True},
    "v2": {"prefixes": ["CBIQA_", "QC0", "ZZA000"], "cq_test": True},
    "v3": {"prefixes": ["CBIQA_", "QC0", "ZZA"], "cq_test": True},
}
CURRENT_RULE_VERSION = "v3"

# Pick-time cut-offs (UTC) that decide which rule version applied when a sample was first picked.
V0_PICKS_FROM = "1970-01-01 00:00:01"
V1_PICKS_FROM = "2020-10-15 16:15:00"
V2_PICKS_FROM = "2020-12-15 14:19:03"
# Latest end allowed for a legacy reclassification range.
LEGACY_RANGE_LIMIT = "2020-12-17 00:00:00"

# Issue codes of the report flow and their severities.
SEVERITY = {
    1: "DEBUG",
    2: "CRITICAL",
    3: "WARNING",
    4: "ERROR",
    5: "WARNING",
    6: "WARNING",
    7: "WARNING",
    9: "CRITICAL",
    10: "CRITICAL",
    12: "ERROR",
    13: "WARNING",
    16: "ERROR",
    17: "ERROR",
    18: "ERROR",
    19: "ERROR",
    20: "ERROR",
    21: "ERROR",
    22: "ERROR",
    25: "ERROR",
    27: "ERROR",
    32: "CRITICAL",
    33: "ERROR",
    34: "ERROR",
    35: "CRITICAL",
}
# Codes whose summaries keep up to five example line numbers.
CODES_WITH_EXAMPLES = [3, 4, 5, 6, 7, 9, 12, 13, 16, 17, 18, 19, 20, 21]
EXAMPLES_KEPT = 5
# Severities that make a file's outcome 'errors'.
FAILING_SEVERITIES = ["ERROR", "CRITICAL"]

# Message subjects and field names.
CREATE_SUBJECT = "create-plate-map"
UPDATE_SUBJECT = "update-plate-map-sample"
CREATE_FEEDBACK_SUBJECT = "create-plate-map-feedback"
MESSAGE_FED = "RabbitMQ"
FILE_FED = "SFTP"
UPDATABLE_FIELDS = {"mustSequence": "must_sequence", "preferentiallySequence": "preferentially_sequence"}

# Message error codes.
CREATE_UNPARSED = 1
CREATE_UNKNOWN_LAB = 2
CREATE_EMPTY_FIELD = 3
CREATE_NOT_UNIQUE = 4
CREATE_BAD_FORMAT = 5
CREATE_OUT_OF_RANGE = 6
CREATE_PLATE_OTHER_LAB = 7
CREATE_SAMPLE_EXISTS = 8
UPDATE_UNPARSED = 100
UPDATE_NO_FIELDS = 120
UPDATE_REPEATED_FIELD = 121
UPDATE_UNKNOWN_SAMPLE = 160
UPDATE_OUT_OF_DATE = 161
UPDATE_PLATE_PICKED = 162

# Pick list: plate state that may still be written, plate size, well state of a pickable sample.
PENDING = "pending"
PLATE_SIZE = 96
PICKABLE = "pickable"

# Robot event types that mark a pick, per robot.
TECAN_EVENT = "cherrypick_layout_set"
BECKMAN_EVENT = "lh_beckman_cp_destination_created"

# Consortium id pool: ids '<prefix>-N' plus a six-digit ordinal up to this bound.
CONSORTIUM_POOL_SIZE = 20000
