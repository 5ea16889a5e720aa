"""Code dictionaries used to label raw bank codes.

The values appear verbatim in the curated tables, so they are kept
verbatim.
"""

from __future__ import annotations

# Brazilian federative units: two-letter code -> full name (27 entries).
STATE_NAMES: dict[str, str] = {
    "AC": "Acre",
    "AL": "Alagoas",
    "AP": "Amapá",
    "AM": "Amazonas",
    "BA": "Bahia",
    "CE": "Ceará",
    "DF": "Distrito Federal",
    "ES": "Espírito Santo",
    "GO": "Goiás",
    "MA": "Maranhão",
    "MT": "Mato Grosso",
    "MS": "Mato Grosso do Sul",
    "MG": "Minas Gerais",
    "PA": "Pará",
    "PB": "Paraíba",
    "PR": "Paraná",
    "PE": "Pernambuco",
    "PI": "Piauí",
    "RJ": "Rio de Janeiro",
    "RN": "Rio Grande do Norte",
    "RS": "Rio Grande do Sul",
    "RO": "Rondônia",
    "RR": "Roraima",
    "SC": "Santa Catarina",
    "SP": "São Paulo",
    "SE": "Sergipe",
    "TO": "Tocantins",
}

# Account holder kinds: PF is an individual, PJ a company.  Accounts and
# customers use the same two labels.
ACCOUNT_TYPE_LABELS: dict[str, str] = {
    "PF": "Pessoa Física",
    "PJ": "Pessoa Jurídica",
}
CUSTOMER_TYPE_LABELS: dict[str, str] = dict(ACCOUNT_TYPE_LABELS)

# The one proposal status that counts as an approval (compared exactly).
APPROVED_STATUS = "Aprovada"

# Tokens that landing CSV files and workbooks use for a missing value, besides
# an empty field.  Other text, such as "None" or "nan", is kept as data.
CSV_NULL_TOKENS: tuple[str, ...] = ("", "NA", "N/A", "null", "NaN")
