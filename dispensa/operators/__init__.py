"""DataFrame -> DataFrame operators: cleaning, reshaping, analyses, reports, measures."""
