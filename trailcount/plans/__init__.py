"""Jobs built from the operators: reports, loads and audits."""
