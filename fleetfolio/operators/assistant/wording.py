"""Vocabulary and regexes for parsing questions. Patterns match the normalized question: lowercase words and entity placeholders."""

# Stop words that carry no information about the question's topic.
FUNCTION_WORDS = """
    a about all an and any are as at be by did do does each every for from give has have how in is it its list many me
    my of on or our per say show tell that the their there these this those to was we were what when where which who
    why with
""".split()
# Equipment descriptors and request keywords that can appear in an entity position but are not entity names.
DESCRIPTIVE_WORDS = """
    across active assets average behind certificate certificates certification certifications certified certs come
    compare conditional count current decommissioned describe distinct elevated entire equipment explain fleet get got
    high installed latest mean medium model most new newest only overdue reason recent report risk s standby status
    total uncertified unit units verdict whole
""".split()
ORDINARY_WORDS = FUNCTION_WORDS + DESCRIPTIVE_WORDS

_OTHER_WORD = rf"(?!(?:{'|'.join(ORDINARY_WORDS)})(?: |\z))[^ <]+"
_BEFORE_NAME = r"(?:\A| )(?:the|a|an|all|our|of|for|from|many|which|count|<>)"
# Unrecognized words in an entity position: before an equipment term, as a model or certificate number, or as
# the object of the question.
_UNKNOWN_MANUFACTURER = rf"{_BEFORE_NAME}(?: {_OTHER_WORD})+ (?:<equipment_type>|<model_number>|assets\b|units\b|equipment\b)"
_UNKNOWN_NUMBER = rf"(?:\b(?:model|number|certific\w+|report|as|is|of|did|does)|<manufacturer>) {_OTHER_WORD} \d{{2,}}"
UNKNOWN_NAME = f"{_UNKNOWN_MANUFACTURER}|{_UNKNOWN_NUMBER}"
UNKNOWN_OBJECT = (
    rf"\b(?:of|for|from|at|in|come|did|does|has|is|was)(?: the)?(?: {_OTHER_WORD}){{2}}"
)

_WHY = r"\b(?:why|how come|reasons?|behind|explain|cause[ds]?|what made|led to)\b"
WHY_CONDITIONAL = rf"\A(?=.*\bconditional(?:ly)?\b).*{_WHY}"
LATEST = r"\b(?:latest|newest|last|most recent)\b"
INSTALLED = (
    r"\b(?:assets|units|fleet|installed|manufacturers|sites|facilities|our equipment)\b"
)
ABOUT_FLEET = (
    rf"{INSTALLED}|\b(?:(?:count|sum) of|the number of|total|average|mean|pass rate)\b"
)
ABOUT_REPORTS = rf"{WHY_CONDITIONAL}|\b(?:report|test|testing|tolerance|threshold|component|made of|failure|model)s?\b"
# Types of report findings that a question can request for a set of assets.
FINDINGS = {
    "failed_tests": r"\bfailures\b|\A(?=.*\btest).*\b(?:fail(?:ed|s|ing)?|not pass(?:ed)?)\b",
    "tolerances": r"\btolerances?\b",
    "materials": r"\bmade (?:of|from)\b|\bmaterials\b",
}
# Maps common query terms to the terms used in reports.
SYNONYMS = {
    "heavy": "weight",
    "mass": "weight",
    "made": "material",
    "temperature": "temp",
    "limit": "threshold",
}

MEAN = r"\b(?:average|mean|avg|typical)\b"
SHARE = r"\b(?:share|percent|percentage|proportion|fraction|ratio|rate|median)\b"
_COUNT = r"\b(?:how many|number of|count|most)\b"
# Patterns for the metric model's measures. Order matters: the first match is used.
MEASURES = {
    "certification_pass_rate": r"pass(?:ing)? (?:rate|percentage|ratio)",
    "avg_purchase_price_usd": rf"{MEAN}.* price",
    "average_weight_kg": rf"{MEAN}.* (?:weight|mass)",
    "avg_operating_temp_range_c": rf"{MEAN}.* temp(?:erature)? (?:range|span)",
    "avg_labor_hours_per_work_order": rf"{MEAN}.* labou?r",
    "avg_maintenance_cost_per_asset_usd": rf"{MEAN}.* (?:maintenance|repair) cost",
    "total_parts_cost_usd": r"parts? (?:cost|spend)|(?:spent|spend|spending|cost) (?:on|of|for) (?:spare )?parts",
    "total_maintenance_cost_usd": r"(?:maintenance|repair) (?:cost|spend)|(?:spen[dt]|cost) o[nf] (?:maint|repair)",
    "total_purchase_value_usd": r"purchase (?:value|price|cost)",
    "total_contract_value_usd": r"contract value|value of (?:\w+ )?contracts",
    "total_labor_hours": r"labou?r hours|hours of labou?r|hours worked",
    "total_downtime_hours": r"down ?time",
    "emergency_repairs": r"emergenc(?:y|ies)|breakdowns",
    "corrective_repairs": r"corrective (?:repair|work)",
    "preventive_maintenance_count": r"preventive",
    "critical_priority_work_orders": r"critical (?:priority|work)",
    "high_priority_work_orders": r"high priority",
    "open_work_orders": r"open (?:work )?orders|orders .*\bopen",
    "completed_work_orders": r"completed (?:work )?orders|orders .*completed",
    "total_work_orders": r"work orders",
    "high_risk_assets": r"high risk",
    "medium_risk_assets": r"medium risk",
    "elevated_risk_assets": r"elevated risk",
    "warranties_expiring_soon": r"warrant.* expir\w+ soon|expiring warrant",
    "expired_warranties": r"expired warrant|warrant.* expired|out of warranty",
    "overdue_inspections": r"overdue",
    "inspections_due_soon": r"due (?:\w+ )*soon",
    "conditional_certification_count": r"conditional",
    "certification_pass_count": r"pass count|passed certification|passing certific",
    "uncertified_assets": r"uncertified|not certified|(?:without|no|lack) (?:a )?certific",
    "certified_assets": r"\bcertified(?! as\b)",
    "assets_under_maintenance": r"under maintenance",
    "decommissioned_assets": r"decommissioned",
    "active_assets": r"\bactive(?! (?:warrant|contract))",
    "distinct_facilities": rf"{_COUNT} (?:of )?(?:distinct |different )?(?:sites|facilities)",
    "distinct_manufacturers": rf"{_COUNT} (?:of )?(?:distinct |different )?(?:manufacturers|makers|suppliers)",
    "total_assets": rf"{_COUNT}(?=.*(?:assets|units|equipment|machines))|asset count|total assets",
}
# Alias patterns for dimensions that can be referred to by other names.
DIMENSIONS = {
    "facility_type": r"(?:facility|site) types?",
    "facility_name": r"facility names?|facility|facilities|sites?|locations?",
    "material_type": r"material(?: types?)?",
    "equipment_type": r"equipment types?|types? of equipment|types?",
    "manufacturer": r"manufacturers?|makers?|suppliers?|vendors?",
    "city": r"city|cities",
    "voltage_rating": r"voltages?(?: ratings?)?",
    "certified_ip_rating": r"(?:certified )?ip ratings?",
}
GROUPED_BY = r"\b(?:by|per|each|every|across|(?:which|what)(?=.* (?:most|highest|lowest|fewest)\b))"
# Asset status filters, as (dimension, value, pattern) tuples.
STATES = [
    ("certification_status", "conditional", r"conditional"),
    ("certification_status", "pass", r"passing certific|passed certific"),
    ("inspection_status", "overdue", r"overdue"),
    ("inspection_status", "duesoon", MEASURES["inspections_due_soon"]),
    ("warranty_status", "expired", MEASURES["expired_warranties"]),
    ("warranty_status", "expiringsoon", MEASURES["warranties_expiring_soon"]),
    ("contract_status", "expired", r"expired contract"),
    ("contract_status", "active", r"active contract"),
    ("operational_status", "active", MEASURES["active_assets"]),
    ("operational_status", "standby", r"standby"),
    ("operational_status", "undermaintenance", r"under maintenance"),
    ("operational_status", "decommissioned", r"decommissioned"),
    ("risk", "high", r"high risk"),
    ("risk", "medium", r"medium risk"),
    ("risk", "elevated", r"elevated risk"),
]
