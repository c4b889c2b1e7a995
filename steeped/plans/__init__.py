"""The jobs' logic as DataFrame functions: reports, checks, menu cleaning, generation, loading, forecasts."""
