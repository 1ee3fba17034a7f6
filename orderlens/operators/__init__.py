"""DataFrame operators: row rules, integrity checks, profiling, sales analytics, data-quality
checks against reference dimensions, approximate summaries, combining fragments, synthesis and
fault injection."""
