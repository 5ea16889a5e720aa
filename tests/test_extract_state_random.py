"""extract_state agrees with Python's re (Unicode \\b, \\s, \\d; $ before a final
newline) on many generated addresses."""

import random
import re

from caixa.functions import extract_state

PATTERNS = (r"/\s*([A-Z]{2})\b", r"\b([A-Z]{2})\s*\d{5}-?\d{3}$", r"\b([A-Z]{2})\s*$")
TOKENS = ["Rua", "Av.", "SP", "RS", "rs", "MG", "ZZ", "SEÇÃO", "ÉS", "Ção", "/", " / ", "/", " ", "  ", "-",
          " - ", ",", ", ", "90000-000", "90000000", "9000-000", "1", "42", "\n", "\t", "Çà", "BA1", "_PE", "PE_"]


def python_state(text):
    if text is None:
        return None
    for p in PATTERNS:
        m = re.search(p, text)
        if m:
            return m.group(1)
    return None


def test_matches_python_re_on_generated_addresses(spark):
    rng = random.Random(7)
    texts = ["".join(rng.choice(TOKENS) for _ in range(rng.randint(1, 8))) for _ in range(3000)]
    texts += [None, "", "Rua A / SEÇÃO 3, Cidade - BA", "Porto Alegre RS 90000-000\n", "x RS\n\n"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")
    got = {r["i"]: r["uf"] for r in df.select("i", extract_state("s").alias("uf")).collect()}
    wrong = [(texts[i], got[i], python_state(texts[i])) for i in range(len(texts)) if got[i] != python_state(texts[i])]
    assert not wrong, wrong[:5]
