"""What queries over text return, stated in SQL over the same tables."""

# Ten best documents for every item. Terms are compared one by one, without any automaton.
DOCUMENTS_FOR_ITEMS = r"""
with words as (
  select doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) as term
  from documents
), counted as (select doc_id, term, count(*)::bigint as tf from words group by all),
sizes as (select doc_id, sum(tf)::bigint as n from counted group by all),
corpus as (select count(*)::bigint as n_docs, sum(n)::bigint as n_terms from sizes),
frequencies as (select term, count(*) as df from counted group by all),
wanted as (
  select distinct item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) as term
  from benchmark
), scored as (
  select item_id, doc_id,
    sum(floor(1000 * ln((2 * n_docs + 2) / (2 * df + 1)))::bigint * ((1000000000 * tf) // (1000 * tf + 8 * (10 + (90 * n * n_docs) // n_terms))))::bigint as score
  from wanted join frequencies using (term) join counted using (term) join sizes using (doc_id) cross join corpus
  group by all
), ranked as (select item_id, row_number() over (partition by item_id order by score desc, doc_id)::int as rank, doc_id, score from scored where score > 0)
select * from ranked where rank <= 10
"""
