"""Domain constants and business rules of the maintenance organisation."""

# Default batch IDs for rows that have none, in batch loads and streams respectively.
FULL_HISTORY_BATCH = "full_history_load"
STREAMED_BATCH = "streamed"

# Allowed values for categorical columns.
COMPONENT_CLASSES = (
    "hydraulic_pump",
    "actuator",
    "avionics_module",
    "landing_gear",
    "environmental_control",
)
EVENT_TYPES = ("Unscheduled", "Scheduled", "Routine")
PRIORITY_CODES = ("Routine", "Priority", "AOG")
STATUSES = ("Open", "Closed")

# A repair is long when it stays open for strictly more than this many hours.
LONG_REPAIR_HOURS = 48

# Percentage of open events that planners have the capacity to review.
DEFAULT_CAPACITY_PCT = 10

# Relative maintenance activity from January to December.
MONTH_WEIGHTS = (0.85, 0.85, 0.95, 1.05, 1.25, 1.35, 1.40, 1.35, 1.15, 0.95, 0.85, 0.80)

# Default bases, used when the raw directory provides none: code, name, planned staffing,
# and the aliases that source systems use for the code.
STANDARD_BASES = (
    ("SD", "San Diego", 0.90, ("san diego",)),
    ("NORVA", "Norfolk", 0.75, ("norfolk", "norfolk va")),
    ("JAX", "Jacksonville", 0.85, ("jacksonville",)),
    ("LEMOORE", "Lemoore", 0.70, ("nas lemoore",)),
    ("WHIDBEY", "Whidbey Island", 0.80, ("whidbey island", "whidbey isl")),
    ("OCEANA", "Oceana", 0.65, ("nas oceana",)),
)

# SQL predicates on loaded events, shared by several jobs.
IS_OPEN = "status = 'Open'"
IS_FAILURE = "event_type = 'Unscheduled'"
IS_FINISHED = "status = 'Closed' AND exceeds_48h IS NOT NULL"
