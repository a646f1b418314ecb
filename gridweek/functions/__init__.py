"""Column expressions for time arithmetic, strict parsing, energy source codes, covariates and linear algebra."""
