-- Only whole currency units earn points.
(cents BIGINT) RETURNS BIGINT
RETURN cents DIV 100
