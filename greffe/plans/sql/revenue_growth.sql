WITH disclosed AS (SELECT enterprise, fiscal_year, chiffre_affaires AS revenue FROM ledger_years WHERE revenue > 0)
SELECT this.enterprise, this.fiscal_year, this.revenue::DOUBLE AS chiffre_affaires,
    prior.revenue::DOUBLE AS previous_revenue,
    100 * (this.revenue - prior.revenue)::DOUBLE / prior.revenue AS growth_pct,
    min(this.fiscal_year) OVER company AS base_year,
    100 * (pow(chiffre_affaires / arg_min(this.revenue, this.fiscal_year) OVER company,
        1 / nullif(this.fiscal_year - base_year, 0)) - 1) AS annual_growth_pct
FROM disclosed this
LEFT JOIN disclosed prior ON prior.enterprise = this.enterprise AND prior.fiscal_year = this.fiscal_year - 1
WINDOW company AS (PARTITION BY this.enterprise)
