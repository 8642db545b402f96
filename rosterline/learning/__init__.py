"""Models built on employee history: attrition risk, salary benchmarks, anomaly detection and entity resolution."""
