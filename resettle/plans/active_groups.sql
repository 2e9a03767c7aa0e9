-- Groups that take part in re-settlement.
SELECT group_id, group_name FROM grp
