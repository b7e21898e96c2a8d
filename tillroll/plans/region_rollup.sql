SELECT position, region, revenue::DOUBLE AS revenue, orders FROM ranked_regions
