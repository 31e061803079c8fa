-- uses: outlier_impact
SELECT * EXCLUDE (feed) FROM outlier_impact WHERE feed = 'listing'
