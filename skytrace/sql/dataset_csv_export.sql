-- The labelled dataset, unchanged by its way through CSV.
SELECT * FROM {build_flight_dataset}
