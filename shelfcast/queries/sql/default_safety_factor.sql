-- The standard normal quantile of 10/11, the service level of the default costs.
SELECT 1.335177736118937::DOUBLE AS z
