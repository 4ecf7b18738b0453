"""Code books of the exam questionnaire and school fields, and the study's fixed label sets.

The labels are the published ones of the exam's data dictionary and must match exactly.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Family income (q006): letter code to label, in minimum wages (SM).
INCOME = {
    "A": "Nenhuma renda", "B": "Até 1 SM", "C": "De 1 a 1,5 SM", "D": "De 1,5 a 2 SM",
    "E": "De 2 a 2,5 SM", "F": "De 2,5 a 3 SM", "G": "De 3 a 4 SM", "H": "De 4 a 5 SM",
    "I": "De 5 a 6 SM", "J": "De 6 a 7 SM", "K": "De 7 a 8 SM", "L": "De 8 a 9 SM",
    "M": "De 9 a 10 SM", "N": "De 10 a 12 SM", "O": "De 12 a 15 SM", "P": "De 15 a 20 SM",
    "Q": "Mais de 20 SM",
}

# Father's (q001) and mother's (q002) schooling.
SCHOOLING = {
    "A": "Nunca estudou", "B": "Fundamental Incompleto (Até 5º ano)",
    "C": "Fundamental Incompleto (Até 9º ano)", "D": "Médio Incompleto",
    "E": "Médio Completo", "F": "Superior Completo", "G": "Pós-graduação", "H": "Não sei",
}

# Declared race (tp_cor_raca).
RACE = {0: "Não declarado", 1: "Branca", 2: "Preta", 3: "Parda", 4: "Amarela", 5: "Indígena", 6: "Não disp"}

# Type of school attended (tp_escola).
SCHOOL_TYPE = {1: "Não Respondeu", 2: "Pública", 3: "Privada", 4: "Exterior"}

# School network (tp_dependencia_adm_esc) for reports; anything else is "Não informado".
NETWORK = {1: "Federal", 2: "Estadual", 3: "Municipal", 4: "Privada"}
NETWORK_UNKNOWN = "Não informado"
NETWORKS = ("Federal", "Estadual", "Municipal", "Privada")

# School network labels for model design: the prefixes make the state network the baseline level.
NETWORK_MODEL = {1: "B_Federal", 2: "A_Estadual", 3: "C_Municipal", 4: "D_Privada"}

# Six family-income bands over the income labels; anything else is "Outros".
INCOME_BANDS = (
    ("Sem renda", ("Nenhuma renda",)),
    ("Até 1 SM", ("Até 1 SM",)),
    ("1–2 SM", ("De 1 a 1,5 SM", "De 1,5 a 2 SM")),
    ("2–3 SM", ("De 2 a 2,5 SM", "De 2,5 a 3 SM")),
    ("3–5 SM", ("De 3 a 4 SM", "De 4 a 5 SM")),
    ("> 5 SM", ("De 5 a 6 SM", "De 6 a 7 SM", "De 7 a 8 SM", "De 8 a 9 SM", "De 9 a 10 SM",
                "De 10 a 12 SM", "De 12 a 15 SM", "De 15 a 20 SM", "Mais de 20 SM")),
)
OTHER_BAND = "Outros"

# Right-closed bins over the income ordinal 1-17: (0,3], (3,6], (6,10], (10,17].
INCOME_BINS = ((0, 3, "Até 1,5 SM"), (3, 6, "1,5 a 3 SM"), (6, 10, "3 a 7 SM"), (10, 17, "Acima de 7 SM"))

# University-access bands of the objective score, left-closed at 540, 620 and 700.
ACCESS_BANDS = (
    (None, 540.0, "Acesso Amplo (Licenciaturas, Tecnólogos)"),
    (540.0, 620.0, "Média (Pedagogia, Geografia, História)"),
    (620.0, 700.0, "Média-Alta (Administração, Ciência da Computação)"),
    (700.0, None, "Alta Demanda (Medicina, Direito, Engenharia)"),
)

# Competition types of the quota panel.
QUOTA = "Lei de Cotas (Escola Pública)"
OPEN = "Ampla Concorrência / Outros"
QUOTA_DESCRIPTION_MARKERS = ("LEI 12.711", "ESCOLA PÚBLICA", "ESCOLAS PÚBLICAS")


def map_literal(book: dict) -> Column:
    return F.create_map(*[F.lit(x) for x in chain(*book.items())])


def decode_letter(col: Column | str, book: dict[str, str]) -> Column:
    """Letter code to label after upper-casing; an unknown code passes through as given."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.try_element_at(map_literal(book), F.upper(c)), c)


def decode_number(col: Column | str, book: dict[int, str]) -> Column:
    """Integer code to label; an unknown code passes through as its decimal text."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.try_element_at(map_literal(book), c), c.cast("string"))


def ordinal(col: Column | str, letters: str) -> Column:
    """Position (1-based) of the exact text among ``letters``; anything else null."""
    c = F.col(col) if isinstance(col, str) else col
    pos = F.array_position(F.array(*[F.lit(x) for x in letters]), c)
    return F.when(pos > 0, pos.cast("int"))


def access_band(col: Column | str) -> Column:
    """Left-closed access band label of a score; null in, null out."""
    c = F.col(col) if isinstance(col, str) else col
    expr = F.when(c.isNull(), F.lit(None).cast("string"))
    for lo, hi, label in ACCESS_BANDS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (c >= lo)
        if hi is not None:
            cond = cond & (c < hi)
        expr = expr.when(cond, F.lit(label))
    return expr


def income_band(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for band, labels in INCOME_BANDS:
        cond = c.isin(*labels)
        expr = F.when(cond, F.lit(band)) if expr is None else expr.when(cond, F.lit(band))
    return expr.otherwise(F.lit(OTHER_BAND))
