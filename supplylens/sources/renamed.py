"""Tables under a source's own column names, brought to the names used here."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The purchasing system's column names of quote lines and orders, and ours.
QUOTE_COLUMNS = {
    "CotacaoId": "quote_id",
    "Id": "map_id",
    "Empresa_Id": "company_id",
    "NumeroMC": "map_number",
    "DataMC": "map_date",
    "IdUsuario": "created_by",
    "NegociacaoId": "round_id",
    "SequenciaNegociacao": "round_seq",
    "DataAberturaNegociacao": "round_opened_at",
    "ItemMC_Id": "map_item_id",
    "CodigoMaterial": "material_code",
    "QuantidadeRequisitadaMC": "requested_qty",
    "CodigoFornecedor": "supplier_code",
    "NomeFornecedor": "supplier_name",
    "TotalItem": "line_total",
}
ORDER_COLUMNS = {
    "id": "order_id",
    "NumOC": "order_number",
    "mapacoleta_id": "map_id",
    "NumMpa": "map_number",
    "data": "order_date",
    "STATUS": "status",
    "IdUsuInc": "created_by",
    "CodFor": "supplier_code",
    "NomeFornecedor": "supplier_name",
    "DescricaoCondicaoPagamento": "payment_terms",
    "vlrtotbruto": "gross_total",
    "vlrdesconto": "discount_total",
    "vlrfrete": "freight",
    "TotalOC": "order_total",
    "dataevolucao": "evolved_at",
    "CidadeEntrega": "delivery_city",
    "urgente": "urgent",
}


def renamed(df: DataFrame, names: dict[str, str]) -> DataFrame:
    """``df`` with the columns of ``names`` (source name to ours) first, in that order.

    Source names match in any letter case; one that is missing is an error.
    All other columns follow under their own names, in the source's order.
    """
    found = {c.lower(): c for c in df.columns}
    missing = [theirs for theirs in names if theirs.lower() not in found]
    if missing:
        raise ValueError(f"the source lacks the columns {', '.join(missing)}")
    taken = {theirs.lower() for theirs in names}
    return df.select(
        *(F.col(f"`{found[theirs.lower()]}`").alias(ours) for theirs, ours in names.items()),
        *(F.col(f"`{c}`") for c in df.columns if c.lower() not in taken),
    )
