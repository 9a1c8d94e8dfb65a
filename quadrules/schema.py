"""Quad schema and the exam-scoring vocabulary."""

from __future__ import annotations

from pyspark.sql import types as T

# Every quad is four nullable strings: IRIs without angle brackets, literals without
# quotes or datatype.
QUAD_SCHEMA = T.StructType(
    [
        T.StructField("s", T.StringType(), True),
        T.StructField("p", T.StringType(), True),
        T.StructField("o", T.StringType(), True),
        T.StructField("g", T.StringType(), True),
    ]
)
QUAD_COLUMNS = ["s", "p", "o", "g"]

FEED_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType(), True),
        T.StructField("op", T.StringType(), True),
        T.StructField("s", T.StringType(), True),
        T.StructField("p", T.StringType(), True),
        T.StructField("o", T.StringType(), True),
        T.StructField("g", T.StringType(), True),
        T.StructField("event_at", T.TimestampType(), True),
        T.StructField("loaded_at", T.TimestampType(), True),
    ]
)

TEXT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("value", T.StringType(), True),
    ]
)

RULE_HEADS_SCHEMA = T.StructType(
    [
        T.StructField("rule_name", T.StringType(), True),
        T.StructField("layer", T.IntegerType(), True),
        T.StructField("template", T.StringType(), True),
    ]
)

RDF_TYPE = "http://www.w3.org/1999/02/22-rdf-syntax-ns#type"
RDFS_LABEL = "http://www.w3.org/2000/01/rdf-schema#label"
RDFS_SUBCLASS = "http://www.w3.org/2000/01/rdf-schema#subClassOf"

DEFAULT_NAMESPACE = "urn:quiz#"
SESSION_GRAPH_PREFIX = "urn:quiz:session/"


class Vocabulary:
    """IRIs of the exam vocabulary under one namespace."""

    def __init__(self, ns: str = DEFAULT_NAMESPACE):
        self.ns = ns
        # base facts
        self.proposal = ns + "has_for_proposal_of_answer"
        self.correction = ns + "has_for_correction"
        self.weight = ns + "has_for_weight_of_correction"
        self.corresponds = ns + "correspond_to_question"
        self.part_of = ns + "is_part_of"
        self.wrongly = ns + "has_wrongly_ticked"
        self.rightly = ns + "has_rightly_ticked"
        self.answer_class = ns + "answer"
        self.qua_class = ns + "QUA"
        self.question_class = ns + "question"
        # derived facts
        self.n_proposals = ns + "has_for_number_of_proposals"
        self.n_wrong = ns + "has_for_number_of_wrong_tick"
        self.n_missed = ns + "has_for_number_of_missed_right_tick"
        self.discordance = ns + "has_for_number_of_discordance"
        self.result = ns + "has_for_result"
        self.strongly_wrong = ns + "stronglyWrong"
        self.type = RDF_TYPE
        self.label = RDFS_LABEL
        self.subclass = RDFS_SUBCLASS


VOCAB = Vocabulary()
