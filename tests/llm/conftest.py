import os

import pytest
import tiktoken

from blotter.llm.token_attribution import PATTERN
from blotter.llm.words import read_vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="session")
def tokenizer(vocabulary):
    from blotter.llm.byte_bpe import codec

    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=codec(vocabulary).ranks, special_tokens={})


@pytest.fixture(scope="session")
def odd_texts():
    """Made-up texts: null, empty, white space only, repeated, very long, many scripts."""
    line = "A line that several of these texts repeat, word for word"
    return [
        None,
        "",
        " ",
        "\n\n \t\n",
        "one",
        "one",
        "Ünïcode   漢字 text\x85with\xa0odd　spaces\r\n and ² Ⅷ numbers 123's 😀",
        f"{line}\nfirst own line of text",
        f"  {line.upper()}\t\nsecond own line of text\n{line}",
        f"{line}\n{line}",
        "x" * 30_000,
        "the quick brown fox jumps over the lazy dog and runs " * 500,
        "a b c d e f g h i j a b c d e f g h i j",
    ]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    rows = [(i if i != 4 else None, text, "en" if i % 2 else None, i) for i, text in enumerate(odd_texts)]
    rows.append(rows[-1])
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n_lines int")
