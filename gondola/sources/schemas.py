"""Column definitions and labels shared across layers."""

# Product attributes returned by the model: name, brand, size, generic product, category and edibility.
ATTRIBUTES = ("nome", "marca", "tamanho", "produto_base", "categoria", "comestivel")
ANSWER_FIELDS = ("item", *ATTRIBUTES)

# The allowed labels: food, drink and non-food; edible and not edible.
CATEGORIES = FOOD, DRINK, NON_FOOD = ("Alimento", "Bebida", "Não Alimento")
EDIBILITY = EDIBLE, NOT_EDIBLE = ("SIM", "NÃO")

CLASSIFIED_COLUMNS = ", ".join(f"{name} string" for name in (*ANSWER_FIELDS, "id"))
FEATURE_COLUMNS = ", ".join(f"{name} string" for name in ("id", *ANSWER_FIELDS))
MODEL_CALL_COLUMNS = (
    "call_id bigint, called_at timestamp, products array<string>, response string, finish_reason string,"
    " prompt_tokens int, completion_tokens int"
)
