"""A small edge-case snapshot of nulls, duplicates, ties and unusual text. All data, malformed or not, is synthetic."""

import json
import random
from datetime import timedelta

from tests.plain import md5
from tests.support import utc_timestamp

PRODUCTS = [
    "",
    " ",
    "🔥",
    "￮ fora da ordem UTF-16",
    "Café Serra 500g",
    "Café Serra 500g",
    "CAFÉ  SERRA 500G ",
    "Café Serra Azul 500g",
    "Leite Serra 1L",
    "Leite de Coco Serra Azul 200ml",
    'Suco "Uva", Maçã {oferta} 100% \\ 1L',
    "Sabão\nem Pó\tBrilho 1kg",
    "Arroz Grão 5kg " + "leve mais por menos; " * 70,
    *(
        f"Biscoito Doce {flavour} {grams}g"
        for flavour in ("Coco", "Limão", "Nata")
        for grams in range(100, 1300, 100)
    ),
]
INSTANTS = [
    utc_timestamp(text)
    for text in (
        "1969-12-31T23:59:59.5",
        "2024-02-25T23:59:59.999999",
        "2024-02-26T00:00:00",
        "2024-02-29T23:30:00",
        "2024-03-01T00:00:00",
        "2024-03-01T00:10:00",
        "2024-03-01T00:20:00",
        "2024-03-01T00:30:00",
        "2024-03-01T02:59:00",
    )
]
PRICES = [
    None,
    float("nan"),
    float("inf"),
    float("-inf"),
    -1.0,
    0.0,
    0.5,
    *[4.0, 4.0, 5.0] * 3,
    90.0,
]
RESCUED = [
    None,
    "",
    "[1]",
    '{"price": "R$ 1.2',
    "{}",
    '{"price": null, "Price": 2}',
    '{"price": 3}',
    *(
        json.dumps({"price": text})
        for text in (
            "R$\xa01.234,50",
            "1 2,5",
            "R$R$1",
            "1.23",
            "1,234",
            "",
            "12\n",
            "٣",
        )
    ),
]
LABELS = {
    "nome": [None, "", "Café", "cafe", "Leite"],
    "marca": [None, "", "Serra", "SERRA", "Serra Azul", "Doce", "N/A"],
    "tamanho": [
        None,
        "500g",
        "500 G",
        "6 x 350ml",
        "1,5L",
        "0kg",
        "0x2l",
        "12un",
        "1.kg",
        "2kg\n",
        "a granel",
    ],
    "produto_base": [None, "Café", "Leite", "Leite de Coco", "Coco", "Biscoito"],
    "categoria": [
        None,
        "Alimento",
        "Alimento",
        "Bebida",
        "Não Alimento",
        "NAO-alimentos ",
        "Mercearia",
    ],
    "comestivel": [None, "SIM", "SIM", "NÃO", "true", "nao.", "Talvez"],
}
FILE_NAMES = [
    "a1-20240501-093000.json",
    "a1-20240501-093000123.json",
    "a1-2024050-1093000.json",
    "x-y-20240229-235959.json",
    "20240501-093000.json",
    "20240501093000.json",
    "a1-20230229-093000.json",
    "a1-20240501-240000.json",
    "a1-20240501-0930.json",
    "xjson-20240501-093000.json.json",
    "_hidden.json",
    ".json",
    "with space & 100%+é.json",
    "a2-20240501-093000.JSON",
    "a2-20240501-093000.json.tmp",
]


def make_answer(item: object, **overrides: object) -> dict:
    """Build a model answer with valid defaults and optional field overrides."""
    labels = {
        "nome": "Nome",
        "marca": "Marca",
        "tamanho": "1kg",
        "produto_base": "Base",
    }
    return {
        "item": item,
        **labels,
        "categoria": "Alimento",
        "comestivel": "SIM",
        **overrides,
    }


def generate_tables(seed: int = 7) -> dict[str, list]:
    """Generate the rows of every snapshot table, keyed by table name."""
    rng = random.Random(seed)
    classified = [
        _generate_labelled_item(rng, item)
        for item in rng.choices([*PRODUCTS[::3], "café serra 500g.", "??"], k=60)
    ]
    for row in rng.sample(classified, 6):
        row["id"] = rng.choice([None, "shared"])
    return {
        "offer_files": _generate_files(rng),
        "offers_bronze": _generate_offers(rng),
        "products_silver": [
            (product,)
            for product in [*PRODUCTS[:-4], *PRODUCTS[:9], "Só na prata", None, None]
        ],
        "products_classified": classified + classified[:12],
        "model_calls": _generate_model_calls(rng),
        "product_features": [
            *(_generate_labelled_item(rng, item) for item in PRODUCTS[1::2]),
            _generate_labelled_item(rng, "Só publicado"),
        ],
        "load_control_calls": _generate_load_requests(rng),
    }


def _generate_labelled_item(rng: random.Random, item: str) -> dict:
    return {"item": item, "id": md5(item)} | {
        name: rng.choice(values) for name, values in LABELS.items()
    }


def _generate_offers(rng: random.Random) -> list[dict]:
    offers = [
        {
            "product": rng.choice(
                [None, PRODUCTS[4], PRODUCTS[5], *rng.sample(PRODUCTS, 3)]
            ),
            "price": rng.choice(PRICES),
            "store": rng.choice([None, "a1", "a1", "A1"]),
            "department": rng.choice([None, "Mercearia", "Ofertas"]),
            "scraped_at": rng.choice([None, *INSTANTS]),
            "datasource": rng.choice([None, "a.json", "b.json"]),
            "di_operation_type": rng.choice([None, "I", "D"]),
            "_rescued_data": rng.choice(RESCUED),
        }
        for _ in range(900)
    ]
    return offers + offers[:100]


def _generate_files(rng: random.Random) -> list[tuple]:
    offer = {
        "product": "Pão Francês",
        "price": 7,
        "store": "a1",
        "scraped_at": "2024-04-30T21:14:54.5-03:00",
    }
    invalid_offer = {
        "product": 12,
        "price": "7,00",
        "Price": 1.5,
        "note": None,
        "scraped_at": "2024-02-30T00:00:00Z",
    }
    nested_offer = {
        "product": None,
        "price": 1e3,
        "promo": {"leve": [3]},
        "Price": 2,
        "": True,
    }
    line = json.dumps(offer, ensure_ascii=False)
    contents = [
        "",
        "",
        " \t\r\n",
        "[]",
        f"{line}\r\n\r\n{line}\n{json.dumps(invalid_offer)}\n",
        f"{line}\r\n\r\n{line}\n{json.dumps(invalid_offer)}\n",
        f"{line}\r\n\r\n{line}\n{json.dumps(invalid_offer)}\n",
        json.dumps([offer, None, 404, nested_offer, {}, "fim"], indent=2),
        f"<html>\n{line} resto\n{{'price': 1}}\nnull\n[1]\n{json.dumps(nested_offer)}\n{line[:20]}",
    ]
    arrival_times = [
        utc_timestamp("2024-05-07T23:59:59.9"),
        utc_timestamp("2024-05-08T00:00:00"),
        utc_timestamp("2024-04-01T00:00:00"),
    ]
    return [
        (name, rng.choice(arrival_times), contents[i % len(contents)])
        for i, name in enumerate(FILE_NAMES)
    ]


def _generate_model_calls(rng: random.Random) -> list[dict]:
    overrides = [
        {},
        {},
        {},
        {"categoria": "Bebida"},
        {"categoria": "bebida"},
        {"comestivel": True},
        {"comestivel": "Sim"},
    ]
    overrides += [
        {"marca": None, "tamanho": 12},
        {"nome": ["x"]},
        {"item": None},
        {"item": "inventado"},
        {"extra": 1},
    ]
    calls = []
    for call_id in range(-3, 45):
        products = rng.choices([None, *PRODUCTS[:22]], k=rng.randrange(6))
        records = [
            make_answer(product) | rng.choice(overrides)
            for product in products + products[:1]
        ]
        array_json = json.dumps(
            [*records, *rng.choice([[], [None, "x", [1]], [{"item": PRODUCTS[1]}]])]
        )
        object_json = json.dumps((records or [{}])[0])
        response = rng.choice(
            [
                None,
                "",
                "7",
                array_json[:-9],
                f"```{array_json}```",
                object_json,
                *[array_json] * 9,
            ]
        )
        calls.append(
            {
                "call_id": call_id,
                "called_at": rng.choice(INSTANTS),
                "products": products,
                "response": response,
                "finish_reason": rng.choice([None, "stop", "length", "Length"]),
                "prompt_tokens": rng.choice([None, 2_000_000_000]),
                "completion_tokens": rng.choice([None, 1100]),
            }
        )
    return calls + calls[::5]


def _generate_load_requests(rng: random.Random) -> list[tuple]:
    names = [
        None,
        "offers",
        "Offers",
        "offers ",
        "é" * 25,
        "é" * 25 + " ",
        "never-landed.json",
        *FILE_NAMES[:3],
    ]
    messages = [None, 'd\'água "ok" -- ${x}', "🔥" * 255, "x" * 256]
    return [
        (
            entry_id,
            INSTANTS[2] - timedelta(seconds=entry_id),
            rng.choice(["log", "log", "log", "log", "unlog", "LOG"]),
            rng.choice(names),
            rng.choice(messages),
        )
        for entry_id in rng.sample(range(-50, 500), 150)
    ]
