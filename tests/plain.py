"""Plain Python reference implementations of the library's logic, favoring clarity over speed."""

import hashlib
import json
import re
import unicodedata
from datetime import datetime

NOT_JSON = object()
# datetime.fromisoformat also accepts formats outside ISO 8601 and unrealistic UTC offsets.
ISO_INSTANT = re.compile(
    r"(\d{4}-\d\d-\d\d|\d{8})"
    r"T(\d\d:\d\d(:\d\d([.,]\d+)?)?|\d{4}(\d\d([.,]\d+)?)?)"
    r"(Z|[+-]((0\d|1[0-7])(:?[0-5]\d)?|18(:?00)?))"
)


def md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


def normalize_text(text: str) -> str:
    decomposed = unicodedata.normalize("NFD", text.lower())
    unaccented = "".join(
        char for char in decomposed if not unicodedata.category(char).startswith("M")
    )
    return re.sub("[^a-z0-9]+", " ", unaccented).strip()


def parse_strict_json(text: str | None, **options) -> object:
    """Parse the text as strict JSON, returning NOT_JSON if it is invalid."""

    def reject_constant(name: str) -> None:
        raise ValueError(name)

    try:
        return json.JSONDecoder(parse_constant=reject_constant, **options).decode(
            text or ""
        )
    except ValueError:
        return NOT_JSON


def parse_file_records(body: str) -> list[object]:
    parsed = parse_strict_json(body)
    if isinstance(parsed, list):
        return parsed
    return [
        parse_strict_json(line)
        for line in re.split(r"\r?\n", body)
        if line.strip(" \t")
    ]


def cast_field(name: str, value: object) -> object:
    """Cast the value to its bronze column type, or return None if it does not match the schema."""
    if name == "price":
        return float(value) if type(value) in (int, float) else None
    if not isinstance(value, str):
        return None
    if name == "scraped_at":
        try:
            return (
                datetime.fromisoformat(value) if ISO_INSTANT.fullmatch(value) else None
            )
        except ValueError:
            return None
    return value if name in ("product", "store", "department") else None


def salvage_records(text: str) -> list[dict]:
    """Extract salvageable records by brute force, parsing every brace-delimited substring."""
    records, position = [], 0
    ends = [index + 1 for index, char in enumerate(text) if char == "}"]
    for start in (index for index, char in enumerate(text) if char == "{"):
        for end in ends:
            if position <= start < end:
                record = parse_strict_json(text[start:end])
                if isinstance(record, dict) and isinstance(record.get("item"), str):
                    records.append(record)
                    position = end
    return records


def pending_products(silver: list[dict], classified: list[dict]) -> set[str]:
    return (
        {row["product"] for row in silver}
        - {row["item"] for row in classified}
        - {None}
    )


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right) if left or right else 0.0
