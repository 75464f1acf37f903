"""Input tables and intermediate DataFrames shared across queries."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from turnwire.execution import stage
from turnwire.operators.analyses import with_news_evidence
from turnwire.operators.corpus import english_articles
from turnwire.operators.markdown import model_answers
from turnwire.operators.news import distinct_searches, with_search_keys
from turnwire.operators.prompts import explode_prompts
from turnwire.operators.search import with_search_results
from turnwire.operators.selection import Selection, parse_signals, select_signals
from turnwire.operators.signal_history import filter_dated_signals, newest_signals
from turnwire.operators.terms import distinct_company_terms, resolve_search_terms
from turnwire.plans.reporting import (
    ReportSetup,
    prepare_analysis_requests,
    generate_responses,
)
from turnwire.services.model import Model, RecordedModel
from turnwire.services.news_search import RecordedSearch
from turnwire.sinks.warehouse import Warehouse
from turnwire.sources.tables import InputTables


class Workspace(InputTables):
    """The input tables and warehouse for one query. Intermediate DataFrames are built lazily on first access."""

    def __init__(self, spark: SparkSession, folder: str, output: str | None = None):
        super().__init__(spark, folder)
        self._output = output

    @cached_property
    def warehouse(self) -> Warehouse:
        return (
            Warehouse(self.spark, self._output)
            if self._output
            else Warehouse.scratch(self.spark)
        )

    @cached_property
    def runs(self) -> DataFrame:
        return self.read("signal_runs")

    @cached_property
    def signals(self) -> DataFrame:
        """All signal rows, parsed into typed columns."""
        return parse_signals(self.read("signal_rows"))

    @cached_property
    def selection(self) -> Selection:
        return select_signals(self.runs, self.signals)

    @cached_property
    def resolved(self) -> DataFrame:
        """Selected signals with search terms resolved from the recorded lookups."""
        return resolve_search_terms(
            self.selection.rows, self.read_spread("lookup_replies")
        )

    @cached_property
    def answered(self) -> DataFrame:
        """Selected signals joined with their recorded news search results."""
        return with_search_results(self.resolved, self.recorded_search.latest())

    @cached_property
    def requests(self) -> DataFrame:
        """The full analysis prompts for each run, built from the recorded search results."""
        return prepare_analysis_requests(
            self.selection.completed, stage(self.answered), self.settings
        )

    @cached_property
    def articles(self) -> DataFrame:
        """The English articles in the corpus."""
        return english_articles(self.read_spread("news_articles"))

    def searching(self, *columns: str) -> DataFrame:
        """Return the given columns of the selected signals along with their corpus search keys."""
        return with_search_keys(
            self.selection.rows.select("company_name", "started_at", *columns),
            self.lexicon,
        )

    @cached_property
    def searches(self) -> DataFrame:
        """The distinct searches for the selected signals."""
        return distinct_searches(self.searching())

    @cached_property
    def evidence(self) -> DataFrame:
        """Selected signals enriched with news evidence from their top articles."""
        return with_news_evidence(self.selection.rows, self.articles, self.lexicon)

    @cached_property
    def terms(self) -> DataFrame:
        """Distinct search terms for all companies, including those not selected."""
        return stage(distinct_company_terms(self.read("signal_rows"), self.lexicon))

    @cached_property
    def current_signals(self) -> DataFrame:
        return newest_signals(filter_dated_signals(self.runs, self.signals))

    @cached_property
    def model_answers(self) -> DataFrame:
        return model_answers(self.read_spread("model_calls"))

    @cached_property
    def recorded_model(self) -> RecordedModel:
        return RecordedModel(self.read("lookup_replies"), self.read("model_calls"))

    @cached_property
    def recorded_search(self) -> RecordedSearch:
        return RecordedSearch(self.read_spread("search_responses", "run_id"))

    def responses(self, model: Model | None = None) -> DataFrame:
        """Generate responses to each run's prompts using ``model`` (default: the recorded model)."""
        # Recorded responses are keyed by run ID and prompt number, so the full prompt text is not needed.
        requests = (
            self.requests
            if model
            else explode_prompts(self.selection.completed, self.settings)
        )
        return generate_responses(
            requests, model or self.recorded_model, self.warehouse
        )

    def report_setup(self, model: Model) -> ReportSetup:
        return ReportSetup(self.warehouse, model, self.settings, self.lexicon)
