-- uses: county_months
SELECT
    this.*,
    this.median_close_price / prior_month.median_close_price AS price_vs_prior_month,
    this.median_close_price / prior_year.median_close_price AS price_vs_prior_year
FROM county_months AS this
LEFT JOIN county_months AS prior_month ON prior_month.county_or_parish = this.county_or_parish
    AND prior_month.year_month = this.year_month - INTERVAL 1 MONTH
LEFT JOIN county_months AS prior_year ON prior_year.county_or_parish = this.county_or_parish
    AND prior_year.year_month = this.year_month - INTERVAL 1 YEAR
