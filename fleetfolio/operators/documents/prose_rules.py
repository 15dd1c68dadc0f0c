"""Regex rules for extracting certificate fields from English prose: clause boundaries, negations and field cues."""

from dataclasses import dataclass

from fleetfolio.functions.text import NUMBER

# Split clauses at sentence ends, before a contrast or consequence, and between an old value and its replacement.
CLAUSE_BOUNDARY_PATTERN = (
    r"\n|(?<=[.!?]) (?=\p{Lu})|; |[,:] (?=(?:the|its?|we|our|not)\b)|,? (?=(?:but|so|whereas|while|although) )"
    r"| (?=(?:succeeds|supersedes|replaces|rather than|instead of) )|(?<=(?:superseded|replaced) by) "
)
# Matches a trailing period, unless it is part of an abbreviation in a company name.
TRAILING_PERIOD_PATTERN = r"(?<!\b(?:Co|Inc|Ltd|Corp|Bros|\p{Lu}\.\p{Lu}))\.\z"
# Keywords indicating that the values in a clause do not apply to the certified unit.
NEGATION_PATTERN = (
    r"(?i)\b(?:not|never|cannot|no longer|draft|earlier|previous|former|superseded|supersedes|succeeds|replace[sd]"
    r"|rather than|instead of|applied for|distributor|apart from|trim|packed|packaging|gross|stored|storage)\b"
)

_MODEL_NUMBER_PATTERN = r"\b[A-Z]{2,5}-\d{2,5}(?:-[A-Z]\w*)?\b(?!-\d)"
_STANDARD_PATTERN = r"\b[A-Z]{2,5}\b(?!-)(?: (?:Part )?\d[\w-]*)?"
_NAME_END_PATTERN = r"(?=,? (?:for|is|has|was|sent|who|which|in|on|under) | \(|,?\z)"
_NAME_PATTERN = (
    rf"((?!(?:us|you|them|hand|the|an?|our)\b)\p{{L}}.*?){_NAME_END_PATTERN}"
)
_CELSIUS_PATTERN = r" ?(?:°C|degrees(?: Celsius| C\b)?)"
_TEMPERATURE_RANGE_PATTERN = (
    rf"(?<![\w.-])({NUMBER}(?:{_CELSIUS_PATTERN})? \D*?{NUMBER}){_CELSIUS_PATTERN}"
)


@dataclass(frozen=True)
class ProseRule:
    """Extraction rule for a field: ``cue`` matches context keywords, and ``shapes`` capture the value in group 1.

    Set ``needs_cue`` to require a cue match when values could be confused with those of another field.
    ``bound`` selects the minimum or maximum of the numbers in a value.
    """

    cue: str
    shapes: tuple[str, ...]
    needs_cue: bool = False
    is_list: bool = False
    bound: str | None = None


_EQUIPMENT_TYPE_RULE = ProseRule(
    r"\A",
    (
        rf"\b(?:the|an?|one|for|new) ((?:\p{{Lu}}\p{{L}}+ ){{1,6}}\p{{Lu}}\p{{L}}+) {_MODEL_NUMBER_PATTERN}",
    ),
)

PROSE_RULES = {
    "equipment_name": _EQUIPMENT_TYPE_RULE,
    "equipment_type": _EQUIPMENT_TYPE_RULE,
    "model_number": ProseRule(r"model|type no", (f"({_MODEL_NUMBER_PATTERN})",)),
    "manufacturer": ProseRule(
        r"manufactur|maker|(?:made|built|produced) by|issued to",
        (
            rf"(?i:(?:made|built|manufactured|produced) by|issued to|(?:manufacturer|maker)(?: is|,|:)) {_NAME_PATTERN}",
            rf"(?:\p{{L}} \p{{Lu}}\p{{L}}+|{_MODEL_NUMBER_PATTERN}) from {_NAME_PATTERN}",
        ),
    ),
    "certification_id": ProseRule(
        r"certific|reference|registered", (r"\b([A-Z]{2,5}-\d{4}-\d{3,})\b",)
    ),
    "certification_status": ProseRule(
        r"verdict|outcome|status|decision|certification",
        (r"\b(PASS|CONDITIONAL|FAIL|WITHDRAWN|PENDING)\b",),
    ),
    "safety_rating": ProseRule(
        r"safety|assessed", (r"\b([A-Z]{2,5} (?:Part )?\d[\w-]*)",), needs_cue=True
    ),
    "material_type": ProseRule(
        r"material|housing|shell|made of|built from",
        (r"(?i:made of|built from|shell is|housing:|material:) (\p{Lu}.*)",),
    ),
    "weight_kg": ProseRule(
        r"weigh|mass|\bnet\b|alone", (rf"({NUMBER}) ?(?:kg|kilo(?:gram)?s?)\b",)
    ),
    "voltage_rating": ProseRule(
        r"volt|supply|rated|runs on", (r"\b(\d+ ?V ?[AD]C)\b",)
    ),
    "ip_rating": ProseRule(r"ingress|enclosure|seal", (r"\b(IP\d\d[A-Z]?)\b",)),
    "operating_temp_min_c": ProseRule(
        r"operat|work|service|ambient|\brun", (_TEMPERATURE_RANGE_PATTERN,), bound="min"
    ),
    "operating_temp_max_c": ProseRule(
        r"operat|work|service|ambient|\brun", (_TEMPERATURE_RANGE_PATTERN,), bound="max"
    ),
    "compliance_standards": ProseRule(
        r"compl[iy]|conform|\bmeets?\b|\bmet\b",
        (rf"({_STANDARD_PATTERN}(?:(?:,|,? and) {_STANDARD_PATTERN})*+)",),
        needs_cue=True,
        is_list=True,
    ),
}
