-- Actual against predicted breaches under the benchmark rule.
-- uses: benchmark_scores
select actual, predicted, count(score) as records
from (values (0, 0), (0, 1), (1, 0), (1, 1)) as cells(actual, predicted)
left join benchmark_scores using (actual, predicted)
group by all
