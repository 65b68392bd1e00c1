"""Cutting pending products into model calls, and writing the prompt for each."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    ceil,
    col,
    collect_list,
    concat,
    flatten,
    length,
    lit,
    log2,
    posexplode,
    size,
    sort_array,
    to_json,
    transform,
    when,
)

from gondola.operators.ordering import add_row_numbers

# Products per call, and an output token limit that is usually enough for a full batch.
BATCH_SIZE = 10
MAX_TOKENS = 1100
# Base token estimate per answer. The answer echoes the product, so one token is added per product character.
TOKENS_PER_ANSWER = 60

INSTRUCTION = (
    "A pergunta abaixo traz descrições de mercadorias tiradas de sites de supermercados."
    " Devolva somente um array JSON flat, em uma única linha e sem comentários, com um objeto por descrição."
    " Todos os valores são textos, e cada objeto tem estas chaves:"
    ' "item" (a descrição copiada caractere por caractere, sem corrigir nada),'
    ' "nome" (como a mercadoria se chama),'
    ' "marca" (quem a assina),'
    ' "tamanho" (peso, volume ou quantidade, com a unidade),'
    ' "produto_base" (o tipo de mercadoria, em até duas palavras),'
    ' "categoria" (exatamente "Alimento", "Bebida" ou "Não Alimento") e'
    ' "comestivel" (exatamente "SIM" ou "NÃO").'
    ' Use "N/A" quando faltar a marca ou o tamanho.'
)


def batch_count(products: Column, batch_size: int = BATCH_SIZE) -> Column:
    """Return the number of batches needed for a product count, including a final partial batch."""
    return ceil(products / batch_size)


def assign_batches(products: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Assign already distinct products a 1-based ``row_no`` in code point order and a 0-based ``batch_no``."""
    numbered_products = add_row_numbers(
        products.select("product"), ["product"], "row_no"
    )
    return numbered_products.withColumn(
        "batch_no", batch_count(col("row_no"), batch_size) - 1
    )


def collect_batches(assignments: DataFrame) -> DataFrame:
    """Return one row per batch, with its row number range and sorted ``products``."""
    return assignments.groupBy("batch_no").agg(
        F.min("row_no").alias("first_no"),
        F.max("row_no").alias("last_no"),
        sort_array(collect_list("product")).alias("products"),
    )


def split_to_fit(batches: DataFrame, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Halve each batch until every sub-batch is estimated to fit the output token limit or has a single product.

    Returns one row per sub-batch: ``batch_no``, a 1-based ``piece_no``, ``products`` and ``piece_tokens``.
    """

    def split_if_oversized(batch: Column) -> Column:
        midpoint = ceil(size(batch) / 2).cast("int")
        halves = array(
            F.slice(batch, 1, midpoint), F.slice(batch, midpoint + 1, midpoint)
        )
        return when(
            (size(batch) > 1) & (_estimate_answer_tokens(batch) > max_tokens), halves
        ).otherwise(array(batch))

    iterations = array_repeat(lit(True), ceil(log2(size("products"))).cast("int"))
    sub_batches = aggregate(
        iterations,
        array("products"),
        lambda acc, _: flatten(transform(acc, split_if_oversized)),
    )
    return batches.select(
        "batch_no", posexplode(sub_batches).alias("position", "products")
    ).select(
        "batch_no",
        (col("position") + 1).alias("piece_no"),
        "products",
        _estimate_answer_tokens(col("products")).alias("piece_tokens"),
    )


def plain_payload(products: Column | str) -> Column:
    """Format products as ``[a, b]``, unquoted. Easy to read, but ambiguous when a product contains a comma."""
    return concat(lit("["), array_join(products, ", "), lit("]"))


def json_payload(products: Column | str) -> Column:
    """Serialize products as a JSON array, so the model can echo them exactly regardless of their content."""
    return to_json(products)


def question(payload: Column) -> Column:
    """Build the prompt line that lists the products."""
    return concat(lit('User Question: "'), payload, lit('"'))


def prompt(payload: Column, instruction: str = INSTRUCTION) -> Column:
    """Build the full prompt. Uses concatenation so that product text is never interpreted as a format string."""
    return concat(lit(f"{instruction}\n"), question(payload), lit("\n"))


def _estimate_answer_tokens(products: Column) -> Column:
    return aggregate(
        products,
        lit(0).cast("long"),
        lambda acc, product: acc + TOKENS_PER_ANSWER + length(product),
    )
