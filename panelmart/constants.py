"""Domain constants. Every job takes these as overridable parameters."""

# The indicator the mart is built for: share of complaints answered within
# five working days.
TARGET_METRIC = "Percentual Atendido em 5 Dias Úteis"

# The metric that newer reports publish in its place.
SUCCESSOR_METRIC = "Taxa de Respostas no Prazo Regulamentar"

# Header texts of the two identifier columns of a report sheet.
GROUP_HEADER = "CONGLOMERADO"
METRIC_HEADER = "INDICADOR"

# Portuguese month abbreviations, January to December, as they appear in
# month headers such as "jan/15" or "Fev./15".
MONTH_ABBREVIATIONS = (
    "jan", "fev", "mar", "abr", "mai", "jun",
    "jul", "ago", "set", "out", "nov", "dez",
)

# Century prefixed to two-digit years in month headers ("jan/15" -> 2015).
CENTURY_PREFIX = "20"

# The eight large groups shown side by side in the relative-performance and
# value-matrix reports: (group name, output column).
LISTED_GROUPS = (
    ("AURORA TELECOM", "aurora_telecom"),
    ("BEM-TE-VI", "bem_te_vi"),
    ("CAJUEIRO NET", "cajueiro_net"),
    ("DUNA AZUL", "duna_azul"),
    ("ESTRELA MÓVEL", "estrela_movel"),
    ("FAROL SUL", "farol_sul"),
    ("GIRASSOL", "girassol"),
    ("HORIZONTE VOX", "horizonte_vox"),
)

# Declared sizes of the mart's columns.
GROUP_NAME_MAX_CHARS = 100
SERVICE_MAX_CHARS = 50
VALUE_TYPE = "decimal(10,4)"
VALUE_LIMIT = 1000000  # magnitude a decimal(10,4) cannot reach
