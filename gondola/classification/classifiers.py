"""What a classifier is, and a keyword classifier that stands in for a model where none can be reached."""

import json
import re
import unicodedata
from collections.abc import Callable
from dataclasses import dataclass

from gondola.sources.schemas import DRINK, EDIBLE, FOOD, NON_FOOD, NOT_EDIBLE


@dataclass(frozen=True)
class Request:
    """One call: the filled prompt, the products that it lists and the output limit."""

    prompt: str
    products: list[str]
    max_tokens: int


@dataclass(frozen=True)
class Completion:
    """What came back. ``finish_reason`` is stop, length or error."""

    response: str | None
    finish_reason: str = "stop"
    prompt_tokens: int | None = None
    completion_tokens: int | None = None


FAILED_CALL = Completion(response=None, finish_reason="error")

# A classifier is pickled and called inside tasks, possibly from several threads. It returns FAILED_CALL for a failure
# that concerns just one call, and raises only if going on is pointless, which fails the job.
Classifier = Callable[[Request], Completion]

# Unaccented words that mark a product as non-food or as a drink. Everything else is taken for food.
_NON_FOOD_WORDS = frozenset(
    "absorvente alcool amaciante caes carvao condicionador corporal dental descartavel desinfetante desodorante"
    " detergente escova esponja filtro fralda gatos guardanapo hidratante inseticida lampada limpador lixo papel pilha"
    " racao sabao sabonete sanitaria shampoo vassoura vela xampu".split()
)
_DRINK_WORDS = frozenset(
    "agua bebida cachaca cerveja cha energetico espumante gin isotonico licor nectar refrigerante suco uisque vinho"
    " vodca".split()
)
_SIZE = re.compile(
    r"\b(?:\d++ ?x ?)?\d++(?:[.,]\d++)? ?(?:kg|gr?|ml|l|lt|litros?|un|unidades)\b",
    re.IGNORECASE,
)
_UNKNOWN = "N/A"


def keyword_classifier(request: Request) -> Completion:
    """Answer every product validly from a few keywords. It knows no brands and is meant for dry runs and tests."""
    return Completion(
        json.dumps(
            [_classify_product(product) for product in request.products],
            ensure_ascii=False,
        )
    )


def _classify_product(product: str) -> dict[str, str]:
    size = _SIZE.search(product)
    name = _SIZE.sub(" ", product).split()
    words = set(
        re.findall(
            "[a-z]+",
            unicodedata.normalize("NFKD", product.lower())
            .encode("ascii", "ignore")
            .decode(),
        )
    )
    category = (
        NON_FOOD if words & _NON_FOOD_WORDS else DRINK if words & _DRINK_WORDS else FOOD
    )
    return {
        "item": product,
        "nome": " ".join(name) or _UNKNOWN,
        "marca": _UNKNOWN,
        "tamanho": size.group() if size else _UNKNOWN,
        "produto_base": name[0].capitalize() if name else _UNKNOWN,
        "categoria": category,
        "comestivel": NOT_EDIBLE if category == NON_FOOD else EDIBLE,
    }
