"""Concurrent batch inference with a caller-supplied language model."""

import json
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from urllib import request

import pandas as pd
from pyspark.sql import DataFrame

from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import Scratch

# A model returns the reply to a prompt, or raises. It is pickled and called on the executors.
Model = Callable[[str], str]

CALLS_PER_TASK = 4


def http_model(
    url: str, name: str, temperature: float = 0.3, timeout: float = 60
) -> Model:
    """Create a model that posts a JSON ``prompt`` to an HTTP endpoint and returns its ``response``."""

    def generate(prompt: str) -> str:
        options = {"temperature": temperature}
        body = json.dumps(
            {"model": name, "prompt": prompt, "stream": False, "options": options}
        )
        http_request = request.Request(
            url, body.encode(), {"Content-Type": "application/json"}
        )
        with request.urlopen(http_request, timeout=timeout) as response:
            return json.load(response)["response"]

    return generate


def call_model(model: Model, prompt: str) -> tuple[str | None, str | None]:
    """Call the model and return ``(reply, None)``, or ``(None, error_message)`` if it raises."""
    try:
        return model(prompt), None
    except Exception as error:
        return None, f"{type(error).__name__}: {error}"


def with_model_replies(
    df: DataFrame, instructions: str, model: Model, scratch: Scratch
) -> DataFrame:
    """Add ``reply`` and ``model_error`` columns by calling the model on each row's ``prompt``.

    Prompts are deduplicated and prefixed with the instructions. Replies are materialized eagerly,
    so a downstream retry neither repeats the costly calls nor gets different results.
    """

    def process_prompt(prompt: str) -> tuple[str, str | None, str | None]:
        return prompt, *call_model(model, f"{instructions}\n\n{prompt}")

    def process_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(CALLS_PER_TASK) as pool:
            for batch in batches:
                replies = list(pool.map(process_prompt, batch["prompt"]))
                yield pd.DataFrame(replies, columns=["prompt", "reply", "model_error"])

    # Prompts are small but model calls are slow, so repartition to use every core.
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    prompts = (
        df.select("prompt").dropna().distinct().repartition(num_partitions, "prompt")
    )
    replies = prompts.mapInPandas(
        process_batches, "prompt string, reply string, model_error string"
    )
    return lookup(df, scratch.save(replies), "prompt", "left")
