"""Run a predefined query from the command line."""

import sys

from playshelf.cli import main
from playshelf.llm import queries

JOBS = {
    job.__name__: job
    for job in (
        queries.document_quality,
        queries.pseudonymized_documents,
        queries.benchmark_contamination,
        queries.page_texts,
        queries.documents_without_repeats,
        queries.document_components,
        queries.token_digests,
        queries.url_verdicts,
        queries.archived_pages,
        queries.document_languages,
    )
}

if __name__ == "__main__":
    sys.exit(main(jobs=JOBS))
