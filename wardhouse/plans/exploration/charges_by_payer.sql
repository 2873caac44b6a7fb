SELECT source_of_payment, sum(charges)::DOUBLE AS total_charges FROM fact GROUP BY source_of_payment
