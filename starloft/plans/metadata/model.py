"""The warehouse data model: each table's declared grain, primary key, relationships and column lineage.

The documentation jobs combine it with statistics computed from the stored tables. Tables are listed in load order.
Every table in the normalized store, star schema and marts must be declared here.
"""

from starloft.plans.metadata.model_marts import MART_MODELS
from starloft.plans.metadata.model_star import STAR_MODELS
from starloft.plans.metadata.model_store import NDS_MODELS, STAGING_MODELS
from starloft.plans.metadata.model_terms import TableModel

MODELLED_LAYERS = ("nds", "dds", "marts")

MODEL: dict[str, TableModel] = STAGING_MODELS | NDS_MODELS | STAR_MODELS | MART_MODELS
